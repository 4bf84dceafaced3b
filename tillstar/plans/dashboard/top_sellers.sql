WITH sales AS ${stored_sales},
totals AS (
    SELECT list_name, label, number, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
           sum(total_price) AS revenue
    FROM (
        SELECT 'user' AS list_name, user_id::VARCHAR AS label, user_id AS number, * FROM sales
        UNION ALL SELECT 'product', product_name, NULL, * FROM sales
        UNION ALL SELECT 'city', city, NULL, * FROM sales
    )
    GROUP BY ALL
)
SELECT list_name,
       row_number() OVER (PARTITION BY list_name ORDER BY revenue DESC, number, label)::INT AS place,
       label, sale_count, units, revenue
FROM totals WHERE label IS NOT NULL AND revenue IS NOT NULL QUALIFY place <= 10
