SELECT order_id, user_id, coalesce(min(fitting_key), min(product_key)) AS product_key, order_date,
       city, quantity, total_price, count(*) AS source_rows, count(fitting_key) > 0 AS price_fits
FROM (
    SELECT *, if(${line_total} = total_price, product_key, NULL) AS fitting_key FROM ${stored_sales}
)
GROUP BY order_id, user_id, order_date, city, quantity, total_price
