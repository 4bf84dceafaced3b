WITH totals AS (
    SELECT city, product_name AS name, count(*) AS sales, coalesce(sum(total_price), 0) AS amount
    FROM ${stored_sales} WHERE city IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT *, if(name IS NULL, 6, least(6, row_number() OVER (
        PARTITION BY city ORDER BY name IS NULL, amount DESC, name
    )))::INT AS place
    FROM totals
)
SELECT city, place, if(place < 6, name, NULL) AS product_name, sum(sales)::BIGINT AS sale_count,
       sum(amount) AS revenue
FROM placed GROUP BY ALL
