WITH visits AS (
    SELECT *, order_date - lag(order_date) OVER (
        PARTITION BY product_id, user_id ORDER BY order_date
    ) AS gap
    FROM (SELECT DISTINCT product_id, user_id, order_date FROM ${enrich_sales})
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT product_id, count(DISTINCT user_id) AS user_count,
       count(DISTINCT user_id) FILTER (gap IS NOT NULL) AS repeat_users, count(gap) AS gap_count,
       avg(gap) AS mean_gap, median(gap) AS median_gap
FROM visits GROUP BY ALL
