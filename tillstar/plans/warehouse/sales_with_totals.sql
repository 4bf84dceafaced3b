SELECT *, ${line_total} AS total_price FROM raw_sales
