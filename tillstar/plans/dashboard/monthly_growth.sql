WITH months AS (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month,
           coalesce(sum(total_price), 0) AS revenue
    FROM ${stored_sales} WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT n.*, m.revenue AS previous_month_revenue, y.revenue AS previous_year_revenue,
       if(m.revenue > 0, (n.revenue - m.revenue)::DOUBLE / m.revenue::DOUBLE, NULL) AS month_growth,
       if(y.revenue > 0, (n.revenue - y.revenue)::DOUBLE / y.revenue::DOUBLE, NULL) AS year_growth
FROM months n
LEFT JOIN months m ON m.category IS NOT DISTINCT FROM n.category
                  AND m.order_month = n.order_month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.category IS NOT DISTINCT FROM n.category
                  AND y.order_month = n.order_month - INTERVAL 12 MONTH
