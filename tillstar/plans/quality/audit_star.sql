SELECT *, violations = 0 AS passed
FROM (
    SELECT 'null_key' AS check_name, count(*) AS violations
    FROM stored_facts WHERE product_key IS NULL
    UNION ALL
    SELECT 'orphan_key', count(product_key)
    FROM stored_facts ANTI JOIN stored_products USING (product_key)
    UNION ALL
    SELECT 'unused_version', count(*) FROM stored_products ANTI JOIN stored_facts USING (product_key)
    UNION ALL
    SELECT 'null_date', count(*) FROM stored_facts WHERE order_date IS NULL
    UNION ALL
    SELECT 'repeated_fact', count(*) - count(DISTINCT fact) FROM stored_facts fact
    UNION ALL
    SELECT 'fanned_out_order', count(order_id)
    FROM (SELECT order_id FROM stored_facts GROUP BY order_id HAVING count(DISTINCT product_key) > 1)
    UNION ALL
    SELECT 'total_mismatch', count(*) FROM ${stored_sales} WHERE total_price <> ${line_total}
)
