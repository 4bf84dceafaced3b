WITH active AS (
    SELECT *, min(active_month) OVER (PARTITION BY user_id) AS first_month FROM ${active_months}
), calendar AS (
    SELECT unnest(generate_series(min(active_month), max(active_month), INTERVAL 1 MONTH))::DATE
           AS order_month
    FROM active
), states AS (
    SELECT coalesce(a.active_month, (b.active_month + INTERVAL 1 MONTH)::DATE) AS order_month,
           CASE WHEN a.user_id IS NULL THEN 'lapsed' WHEN b.user_id IS NOT NULL THEN 'retained'
                WHEN a.active_month = a.first_month THEN 'new' ELSE 'returning' END AS state
    FROM active a
    FULL JOIN active b ON a.user_id = b.user_id AND a.active_month = b.active_month + INTERVAL 1 MONTH
)
SELECT order_month, count(*) FILTER (state <> 'lapsed') AS active_users,
       count(*) FILTER (state = 'new') AS new_users,
       count(*) FILTER (state = 'retained') AS retained_users,
       count(*) FILTER (state = 'returning') AS returning_users,
       count(*) FILTER (state = 'lapsed') AS lapsed_users
FROM calendar LEFT JOIN states USING (order_month) GROUP BY ALL
