WITH marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY user_id ORDER BY sent_at)
                        + INTERVAL 30 MINUTE AS after_gap
    FROM (SELECT DISTINCT * FROM sales_feed) WHERE change_kind = 'new' AND user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY sent_at) AS session
    FROM marked
)
SELECT user_id, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS message_count,
       count(DISTINCT product_id) AS product_count, sum(${line_total}) AS revenue
FROM numbered GROUP BY user_id, session
