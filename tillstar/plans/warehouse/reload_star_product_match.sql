SELECT order_id, user_id, product_key, order_date, city, quantity, total_price,
       p.product_id, p.product_name, p.category, p.price
FROM ${enrich_sales} s LEFT JOIN ${build_product_dimension} p ON s.product_id = p.product_id
