SELECT order_id, user_id, order_date, city, quantity, total_price, product_name, category, price
FROM ${stored_sales}
