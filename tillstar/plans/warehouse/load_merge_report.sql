WITH extracts AS (FROM raw_sales UNION ALL FROM resent_sales),
incoming AS (
    SELECT 'loaded' AS stage, * FROM extracts
    UNION ALL BY NAME
    SELECT 'merged' AS stage, * FROM extracts ANTI JOIN sales_feed USING (order_id)
    UNION ALL BY NAME
    SELECT 'merged' AS stage, * FROM ${deciding_messages} WHERE change_kind <> 'cancel'
),
sales AS ${loaded_facts},
totals AS (
    SELECT stage, report, label, number, report IN ('product', 'city', 'user') AS is_ranking,
           count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(total_price) AS revenue
    FROM (
        SELECT 'user' AS report, user_id::VARCHAR AS label, user_id AS number, * FROM sales
        UNION ALL SELECT 'product', product_name, NULL, * FROM sales
        UNION ALL SELECT 'city', city, NULL, * FROM sales
        UNION ALL SELECT 'category', category, NULL, * FROM sales
        UNION ALL SELECT 'month', left(order_date::VARCHAR, 7), NULL, * FROM sales
    )
    GROUP BY ALL
)
SELECT stage, report, label, sale_count, units, revenue
FROM totals WHERE NOT is_ranking OR (label IS NOT NULL AND revenue IS NOT NULL)
QUALIFY NOT is_ranking
     OR row_number() OVER (PARTITION BY stage, report ORDER BY revenue DESC, number, label) <= 10
UNION ALL
SELECT stage, 'total', NULL, count(sales.stage), sum(quantity)::BIGINT, sum(total_price)
FROM (VALUES ('loaded'), ('merged')) stages(stage) LEFT JOIN sales USING (stage) GROUP BY stage
