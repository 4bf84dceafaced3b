SELECT *, sum(revenue) OVER (PARTITION BY city ORDER BY order_date ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY city ORDER BY order_date ROWS 27 PRECEDING) AS revenue_28d,
       sum(revenue) OVER (PARTITION BY city, year(order_date) ORDER BY order_date) AS revenue_ytd
FROM ${daily_city_revenue}
