WITH incoming AS (SELECT * FROM raw_sales)
SELECT order_id, user_id, p.product_key, order_date, city, quantity, total_price
FROM ${added_facts} f LEFT JOIN stored_products p ON p.product_key = f.product_key
