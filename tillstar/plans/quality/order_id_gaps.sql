SELECT previous + 1 AS gap_start, order_id - 1 AS gap_end, order_id - 1 - previous AS missing_count
FROM (
    SELECT order_id, lag(order_id) OVER (ORDER BY order_id) AS previous
    FROM raw_sales WHERE order_id IS NOT NULL
)
WHERE order_id::HUGEINT - previous > 1
