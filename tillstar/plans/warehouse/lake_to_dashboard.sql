SELECT date_trunc('month', order_date)::DATE AS order_month, category,
       count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(total_price) AS revenue
FROM ${reload_star_from_csv} GROUP BY ALL
