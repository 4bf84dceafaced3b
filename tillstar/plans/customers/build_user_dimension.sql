WITH sales AS (
    SELECT *, count(city) OVER (PARTITION BY user_id, city) AS in_city,
           count(category) OVER (PARTITION BY user_id, category) AS in_category
    FROM ${stored_sales} WHERE user_id IS NOT NULL
)
SELECT user_id, min(order_date) AS first_date, max(order_date) AS last_date,
       count(DISTINCT order_id) AS order_count, count(*) AS sale_count,
       sum(quantity)::BIGINT AS units, sum(total_price) AS revenue,
       first(city ORDER BY in_city DESC, city) AS home_city,
       first(category ORDER BY in_category DESC, category) AS top_category
FROM sales GROUP BY ALL
