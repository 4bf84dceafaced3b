SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY city), 0)::DOUBLE AS city_share
FROM (
    SELECT city, category, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
           sum(total_price) AS revenue
    FROM ${stored_sales} GROUP BY ALL
)
