WITH sold AS (
    SELECT if(order_date < DATE '2024-01-15', 'archive', 'live') AS tier, product_key,
           count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(total_price) AS revenue
    FROM stored_facts GROUP BY ALL
)
SELECT tier, product_key, stored_products.product_key IS NOT NULL AS in_dimension,
       sale_count, units, revenue
FROM sold LEFT JOIN stored_products USING (product_key)
UNION ALL
SELECT 'live', product_key, true, 0, NULL, NULL
FROM stored_products ANTI JOIN sold USING (product_key)
