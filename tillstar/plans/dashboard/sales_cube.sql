SELECT grouping(order_year) = 1 AS all_years, grouping(city) = 1 AS all_cities,
       grouping(category) = 1 AS all_categories, order_year, city, category,
       count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(total_price) AS revenue,
       count(DISTINCT user_id) AS user_count
FROM (SELECT *, year(order_date)::INT AS order_year FROM ${stored_sales})
GROUP BY CUBE (order_year, city, category)
HAVING count(*) > 0
