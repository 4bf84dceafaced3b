WITH active AS ${active_months},
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT user_id, min(active_month) AS cohort_month FROM active GROUP BY ALL)
)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INT AS months_since,
       cohort_size, count(*) AS active_users, count(*) / cohort_size AS retention
FROM active JOIN members USING (user_id) GROUP BY cohort_month, months_since, cohort_size
