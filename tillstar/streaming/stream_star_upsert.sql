WITH incoming AS (SELECT * FROM ${deciding_messages} WHERE change_kind <> 'cancel')
SELECT order_id, user_id, product_key, order_date, city, quantity, total_price,
       product_id, product_name, category, price, message_id
FROM ${loaded_facts}
