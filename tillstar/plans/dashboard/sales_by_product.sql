SELECT category, product_name, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
       sum(total_price) AS revenue
FROM ${stored_sales} GROUP BY ALL
