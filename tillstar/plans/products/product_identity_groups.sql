WITH RECURSIVE named AS (
    SELECT DISTINCT product_id, nullif(lower(trim(product_name, ' ')), '') AS name
    FROM raw_sales WHERE product_id IS NOT NULL
), reached AS (
    SELECT product_id, product_id AS other FROM named
    UNION
    SELECT r.product_id, b.product_id
    FROM reached r JOIN named a ON a.product_id = r.other JOIN named b ON a.name = b.name
), counts AS (
    SELECT product_id AS other, count(*) AS sales FROM raw_sales GROUP BY ALL
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size,
       sum(sales)::BIGINT AS group_sale_count
FROM reached JOIN counts USING (other) GROUP BY ALL
