WITH expected AS ${refresh_analytics_view},
counted AS (
    SELECT order_date, 'star' AS side FROM expected
    UNION ALL SELECT order_date, 'view' FROM stored_view
    UNION ALL SELECT order_date, 'missing' FROM (FROM expected EXCEPT ALL FROM stored_view)
    UNION ALL SELECT order_date, 'extra' FROM (FROM stored_view EXCEPT ALL FROM expected)
)
SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(*) FILTER (side = 'star') AS star_rows, count(*) FILTER (side = 'view') AS view_rows,
       count(*) FILTER (side = 'missing') AS missing_rows,
       count(*) FILTER (side = 'extra') AS extra_rows
FROM counted GROUP BY ALL HAVING missing_rows + extra_rows > 0
