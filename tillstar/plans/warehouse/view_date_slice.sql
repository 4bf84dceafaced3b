SELECT * FROM ${refresh_analytics_view}
WHERE order_date >= DATE '2024-02-15' AND order_date < DATE '2024-05-10'
  AND city IN ('Quorvale', 'Port Ysmerre', 'Drummoq, Upper')
  AND category IN ('Workshop', 'Kitchenware', 'Outdoor')
