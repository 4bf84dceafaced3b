WITH daily AS ${daily_city_revenue},
judged AS (
    SELECT d.city, d.order_date, d.revenue, list_sum(list_sort(list(e.revenue))[4:5]) AS middle_two
    FROM (SELECT *, order_date - 7 * unnest(range(1, 9))::INT AS earlier FROM daily) d
    JOIN daily e ON e.city = d.city AND e.order_date = d.earlier
    GROUP BY d.city, d.order_date, d.revenue HAVING count(*) = 8
)
SELECT city, order_date, revenue, middle_two::DOUBLE / 2 AS baseline,
       if(revenue > middle_two, 'spike', 'drop') AS direction
FROM judged WHERE middle_two > 0 AND (revenue > middle_two OR revenue * 4 < middle_two)
