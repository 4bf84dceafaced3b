SELECT dense_rank() OVER (ORDER BY user_id, order_date) AS basket, product_id
FROM (SELECT DISTINCT user_id, order_date, product_id FROM ${enrich_sales})
WHERE COLUMNS(*) IS NOT NULL
