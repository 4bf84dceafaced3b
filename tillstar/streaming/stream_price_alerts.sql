SELECT DISTINCT message_id, sent_at, order_id, product_id, price,
       CASE WHEN min_price IS NULL THEN 'unknown_product' WHEN price IS NULL THEN 'no_price'
            WHEN price < min_price THEN 'too_low' WHEN price > max_price THEN 'too_high'
       END AS reason,
       CASE reason WHEN 'too_low' THEN min_price WHEN 'too_high' THEN max_price END AS price_limit
FROM sales_feed LEFT JOIN product_catalog USING (product_id)
WHERE change_kind <> 'cancel' AND reason IS NOT NULL
