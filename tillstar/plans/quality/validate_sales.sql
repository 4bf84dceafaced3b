SELECT s.*, concat_ws(',',
    if(order_id IS NULL OR user_id IS NULL, 'missing_id', NULL),
    if(p.product_id IS NULL, 'unknown_product', NULL),
    if(price IS NULL OR price < min_price OR price > max_price, 'bad_price', NULL),
    if(quantity BETWEEN 1 AND 5, NULL, 'bad_quantity'),
    if(${order_day} IS NULL, 'bad_date', NULL),
    if(c.city IS NULL, 'unknown_city', NULL)
) AS reasons
FROM raw_sales s
LEFT JOIN product_catalog p ON s.product_id = p.product_id
LEFT JOIN city_list c ON s.city = c.city
WHERE reasons <> ''
