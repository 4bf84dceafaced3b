SELECT *, sale_count * if(product_id IS NULL, 1, version_count) AS inflated_count,
       true_revenue * if(product_id IS NULL, 1, version_count) AS inflated_revenue
FROM (
    SELECT product_id, count(*) AS sale_count,
           count(DISTINCT (product_name, category, price)) AS version_count,
           sum(${line_total}) AS true_revenue
    FROM raw_sales GROUP BY ALL
)
