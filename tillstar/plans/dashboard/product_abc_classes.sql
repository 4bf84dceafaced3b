WITH ranked AS (
    SELECT *, row_number() OVER best AS place, sum(revenue) OVER best AS earned,
           sum(revenue) OVER () AS total
    FROM (SELECT product_id, sum(total_price) AS revenue FROM ${stored_sales} GROUP BY ALL)
    WHERE product_id IS NOT NULL AND revenue > 0
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, place, revenue, earned::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN earned - revenue < 0.8 * total THEN 'A'
            WHEN earned - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
