SELECT * REPLACE (${order_day} AS order_date), ${line_total} AS total_price FROM raw_sales
