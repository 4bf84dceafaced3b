SELECT ${order_day} AS order_date, category, count(*) AS order_count,
       sum(quantity)::BIGINT AS units, sum(${line_total}) AS revenue
FROM ${deciding_messages} WHERE change_kind <> 'cancel' GROUP BY ALL
