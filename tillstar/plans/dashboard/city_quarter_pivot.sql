SELECT city, year(order_date)::INT AS order_year,
       coalesce(sum(total_price) FILTER (quarter(order_date) = 1), 0) AS revenue_q1,
       coalesce(sum(total_price) FILTER (quarter(order_date) = 2), 0) AS revenue_q2,
       coalesce(sum(total_price) FILTER (quarter(order_date) = 3), 0) AS revenue_q3,
       coalesce(sum(total_price) FILTER (quarter(order_date) = 4), 0) AS revenue_q4,
       coalesce(sum(total_price), 0) AS revenue
FROM stored_facts WHERE order_date IS NOT NULL GROUP BY ALL
