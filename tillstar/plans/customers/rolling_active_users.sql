WITH visits AS (
    SELECT user_id, order_date AS visited FROM stored_facts
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(visited), max(visited), INTERVAL 1 DAY))::DATE AS order_date
    FROM visits
)
SELECT order_date, count(DISTINCT user_id) FILTER (visited = order_date) AS users_1d,
       count(DISTINCT user_id) FILTER (visited > order_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM calendar LEFT JOIN visits ON visited BETWEEN order_date - 29 AND order_date
GROUP BY order_date
