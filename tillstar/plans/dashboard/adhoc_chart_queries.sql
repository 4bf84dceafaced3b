-- The standard page of charts.
WITH sales AS ${stored_sales},
leading_cities AS (
    SELECT city FROM sales GROUP BY city ORDER BY sum(total_price) DESC NULLS LAST, city LIMIT 5
), charts AS (
    SELECT 'headline' AS chart, sum(total_price) AS revenue, sum(quantity) AS units,
           count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS user_count,
           avg(total_price)::DOUBLE AS average_sale
    FROM sales
    UNION ALL BY NAME
    SELECT 'monthly_sales' AS chart, date_trunc('month', order_date)::DATE AS period_start,
           sum(total_price) AS revenue, sum(quantity) AS units, count(*) AS sale_count
    FROM sales GROUP BY period_start
    UNION ALL BY NAME
    SELECT 'category_mix' AS chart, category, sum(total_price) AS revenue, sum(quantity) AS units,
           avg(price)::DOUBLE AS average_price
    FROM sales GROUP BY category
    UNION ALL BY NAME
    (SELECT 'best_products' AS chart, product_name, sum(total_price) AS revenue, sum(quantity) AS units
     FROM sales GROUP BY product_name ORDER BY revenue DESC NULLS LAST, product_name LIMIT 10)
    UNION ALL BY NAME
    SELECT 'leading_cities' AS chart, date_trunc('quarter', order_date)::DATE AS period_start,
           s.city, sum(total_price) AS revenue, count(*) AS sale_count
    FROM sales s JOIN leading_cities l ON s.city IS NOT DISTINCT FROM l.city
    GROUP BY period_start, s.city
    UNION ALL BY NAME
    SELECT 'large_sales' AS chart, city, category, count(*) AS sale_count,
           max(total_price) AS largest_sale
    FROM sales WHERE total_price >= 1000 GROUP BY city, category HAVING count(*) >= 2
)
SELECT chart, period_start, city, product_name, category, sale_count, units::BIGINT AS units,
       revenue, order_count, user_count, average_sale, average_price, largest_sale
FROM charts
