SELECT *, ${version_key} AS product_key FROM raw_sales
