-- Every city's revenue on every day from the first sale anywhere to the last.
WITH used AS (SELECT * FROM stored_facts WHERE city IS NOT NULL AND order_date IS NOT NULL),
calendar AS (
    SELECT city, unnest(
        (SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM used)
    )::DATE AS order_date
    FROM (SELECT DISTINCT city FROM used)
)
SELECT city, order_date, coalesce(sum(total_price), 0) AS revenue
FROM calendar LEFT JOIN used USING (city, order_date) GROUP BY ALL
