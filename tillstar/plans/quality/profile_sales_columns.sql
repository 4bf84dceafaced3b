WITH names AS (
    SELECT unnest(['order_id', 'user_id', 'product_id', 'product_name', 'category', 'price',
                   'quantity', 'order_date', 'city']) AS column_name,
           (SELECT count(*) FROM raw_sales) AS row_count
), frequencies AS (
    SELECT column_name, cell, count(*) AS n
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_sales)
          ON COLUMNS(*) INTO NAME column_name VALUE cell)
    GROUP BY ALL
)
SELECT column_name, row_count, (row_count - coalesce(sum(n), 0))::BIGINT AS null_count,
       count(cell) AS distinct_count, max(length(cell))::INT AS max_length,
       first(cell ORDER BY n DESC, cell) AS top_value, coalesce(max(n), 0) AS top_count
FROM names LEFT JOIN frequencies USING (column_name)
GROUP BY column_name, row_count
