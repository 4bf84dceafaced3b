SELECT count(*) AS sale_count, sum(quantity)::BIGINT AS units, sum(total_price) AS revenue,
       count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS user_count,
       revenue::DOUBLE / nullif(order_count, 0) AS average_order_value
FROM stored_facts
