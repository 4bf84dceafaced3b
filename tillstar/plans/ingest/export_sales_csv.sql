SELECT order_id, user_id, nullif(product_id, '') AS product_id,
       nullif(product_name, '') AS product_name, nullif(category, '') AS category, price, quantity,
       nullif(order_date, '') AS order_date, nullif(city, '') AS city
FROM raw_sales
