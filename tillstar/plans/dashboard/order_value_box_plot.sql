WITH sorted AS (
    SELECT category, count(*) AS n, list(total_price ORDER BY total_price) AS v
    FROM ${stored_sales} WHERE total_price IS NOT NULL GROUP BY ALL
), quartiles AS (
    SELECT *, [
        v[p // 4 + 1] + (v[(p + 3) // 4 + 1] - v[p // 4 + 1]) * (p % 4)::TINYINT * 0.25
        FOR p IN [n - 1, 2 * (n - 1), 3 * (n - 1)]
    ] AS q
    FROM sorted
), fenced AS (
    SELECT *, [
        x FOR x IN v IF x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1])
    ] AS inside
    FROM quartiles
)
SELECT category, n AS sale_count, q[1]::DOUBLE AS lower_quartile, q[2]::DOUBLE AS median_value,
       q[3]::DOUBLE AS upper_quartile, inside[1] AS low_whisker, inside[-1] AS high_whisker,
       n - len(inside) AS outlier_count
FROM fenced
