SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS sale_count
FROM stored_facts GROUP BY ALL
