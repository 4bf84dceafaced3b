WITH sales AS (
    SELECT order_date, quantity, total_price,
           if(order_id IN (SELECT order_id FROM sales_feed), 'removed', 'kept') AS fate
    FROM stored_facts
    UNION ALL
    SELECT ${order_day}, quantity, ${line_total}, 'added'
    FROM ${deciding_messages} WHERE change_kind <> 'cancel'
)
SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(*) FILTER (fate = 'removed') AS removed_count,
       count(*) FILTER (fate = 'added') AS added_count,
       bool_or(fate <> 'kept') AS rewritten,
       count(*) FILTER (fate <> 'removed') AS sale_count,
       (sum(quantity) FILTER (fate <> 'removed'))::BIGINT AS units,
       sum(total_price) FILTER (fate <> 'removed') AS revenue
FROM sales GROUP BY ALL
