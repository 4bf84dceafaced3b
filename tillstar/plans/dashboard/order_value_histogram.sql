SELECT *, sum(sale_count) OVER (ORDER BY bin_start) / sum(sale_count) OVER () AS cumulative_share
FROM (
    SELECT (total_price - (total_price % 50 + 50) % 50)::DECIMAL(38, 2) AS bin_start,
           count(*) AS sale_count, sum(total_price) AS revenue
    FROM stored_facts WHERE total_price IS NOT NULL GROUP BY ALL
)
