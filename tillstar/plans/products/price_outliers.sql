WITH usual AS (
    SELECT product_id, median(price::DECIMAL(20, 3)) AS middle
    FROM raw_sales GROUP BY ALL HAVING count(price) >= 5
)
SELECT order_id, product_id, price, middle::DOUBLE AS median_price,
       if(price > middle, 'high', 'low') AS direction
FROM raw_sales JOIN usual USING (product_id)
WHERE middle > 0 AND (price > 3 * middle OR 3 * price < middle)
