-- Holds as long as no content key is in use already.
SELECT product_id, product_name, category, price, min(stored_key) AS previous_key,
       coalesce(min(stored_key), ${version_key}) AS product_key
FROM (
    SELECT product_id, product_name, category, price, product_key AS stored_key FROM stored_products
    UNION ALL
    SELECT product_id, product_name, category, price, NULL FROM raw_sales
)
GROUP BY product_id, product_name, category, price
