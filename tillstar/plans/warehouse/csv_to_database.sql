SELECT * EXCLUDE (product_id, product_name, category, price) FROM ${reload_star_from_csv}
