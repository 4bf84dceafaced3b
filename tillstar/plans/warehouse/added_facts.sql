-- The facts that the rows of a relation named incoming become, under stored keys where there are any.
SELECT order_id, user_id, coalesce(p.product_key, f.product_key) AS product_key, order_date, city,
       quantity, total_price, f.product_id, f.product_name, f.category, f.price
FROM ${loaded_facts} f
LEFT JOIN (SELECT * REPLACE (min(product_key) AS product_key) FROM stored_products GROUP BY ALL) p
       ON p.product_id = f.product_id AND p.product_name IS NOT DISTINCT FROM f.product_name
      AND p.category IS NOT DISTINCT FROM f.category AND p.price IS NOT DISTINCT FROM f.price
