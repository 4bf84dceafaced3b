SELECT date_trunc('hour', sent_at) AS hour_start, city, count(*) AS message_count,
       sum(quantity)::BIGINT AS units, sum(${line_total}) AS revenue
FROM (SELECT DISTINCT * FROM sales_feed) WHERE change_kind = 'new' GROUP BY ALL
