SELECT order_id, user_id, product_id, product_name, category, price, quantity, order_date, city
FROM ${upload_records} SEMI JOIN ${current_uploads} USING (upload_id)
