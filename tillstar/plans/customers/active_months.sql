SELECT DISTINCT user_id, date_trunc('month', order_date)::DATE AS active_month
FROM ${enrich_sales} WHERE user_id IS NOT NULL AND order_date IS NOT NULL
