SELECT DISTINCT product_id, product_name, category, price, ${version_key} AS product_key
FROM raw_sales
