WITH quarters AS (
    SELECT category, product_id, date_trunc('quarter', order_date)::DATE AS quarter_start,
           sum(quantity) AS units, sum(total_price) AS revenue
    FROM ${stored_sales}
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 AND total_price > 0
    GROUP BY ALL
), paired AS (
    SELECT coalesce(n.category, p.category) AS category,
           coalesce(n.quarter_start, (p.quarter_start + INTERVAL 3 MONTH)::DATE) AS quarter_start,
           n.revenue AS present, p.revenue AS past,
           (((p.revenue * 200)::HUGEINT * n.units + p.units) // (2 * p.units))::DECIMAL(36, 0) * 0.01
           AS held
    FROM quarters n
    FULL JOIN quarters p ON n.category IS NOT DISTINCT FROM p.category AND n.product_id = p.product_id
                        AND n.quarter_start = p.quarter_start + INTERVAL 3 MONTH
)
SELECT category, quarter_start, sum(present) - sum(past) AS revenue_change,
       coalesce(sum(held - past), 0) AS volume_effect,
       coalesce(sum(present - held), 0) AS price_effect,
       coalesce(sum(present) FILTER (past IS NULL), 0) AS gained_effect,
       coalesce(-sum(past) FILTER (present IS NULL), 0) AS lost_effect
FROM paired GROUP BY ALL HAVING revenue_change IS NOT NULL
