WITH days AS (
    SELECT product_id, order_date, first(price ORDER BY n DESC, price DESC) AS price, sum(n) AS sales
    FROM (SELECT product_id, order_date, price, count(*) AS n FROM ${enrich_sales} GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY product_id, order_date
), periods AS (
    SELECT product_id, order_date AS valid_from,
           lead(order_date) OVER (PARTITION BY product_id ORDER BY order_date) AS valid_to, price
    FROM (
        SELECT * FROM days
        QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY order_date)
    )
)
SELECT p.*, sum(sales)::BIGINT AS sale_count
FROM periods p JOIN days d ON p.product_id = d.product_id
WHERE order_date >= valid_from AND (valid_to IS NULL OR order_date < valid_to)
GROUP BY ALL
