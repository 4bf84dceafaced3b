WITH incoming AS (SELECT * FROM raw_sales)
SELECT order_id, user_id, product_key, order_date, city, quantity, total_price,
       product_id, product_name, category, price
FROM ${loaded_facts}
