WITH visits AS (
    SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY order_date) AS visit
    FROM (SELECT DISTINCT user_id, order_date, category FROM ${enrich_sales})
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT a.category AS from_category, b.category AS to_category, count(*) AS transition_count,
       count(DISTINCT a.user_id) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.category) AS from_share
FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.visit + 1 = b.visit
GROUP BY a.category, b.category
