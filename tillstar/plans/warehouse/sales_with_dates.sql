SELECT * REPLACE (${order_day} AS order_date) FROM raw_sales
