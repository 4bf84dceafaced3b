SELECT DISTINCT product_id, product_name, category, price FROM raw_sales
