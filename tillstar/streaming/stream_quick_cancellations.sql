WITH messages AS (SELECT DISTINCT *, ${line_total} AS total_price FROM sales_feed)
SELECT n.message_id AS new_message_id, c.message_id AS cancel_message_id, order_id, n.user_id,
       n.sent_at AS ordered_at, c.sent_at AS cancelled_at, n.total_price
FROM messages n JOIN messages c USING (order_id)
WHERE n.change_kind = 'new' AND c.change_kind = 'cancel'
  AND c.sent_at BETWEEN n.sent_at AND n.sent_at + INTERVAL 1 HOUR
