WITH keys AS (SELECT product_key, ${version_key} AS new_key FROM stored_products),
rekeyed AS (SELECT new_key FROM stored_facts JOIN keys USING (product_key))
SELECT product_key AS old_key, new_key,
       (SELECT count(*) FROM rekeyed WHERE rekeyed.new_key = keys.new_key) AS sale_count
FROM keys
