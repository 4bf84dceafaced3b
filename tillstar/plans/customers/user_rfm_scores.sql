WITH users AS (
    SELECT user_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
           count(DISTINCT order_id) AS order_count, coalesce(sum(total_price), 0) AS revenue
    FROM stored_facts WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS money_score
FROM users
