-- Every stored fact with the attributes of its product key.
SELECT * FROM stored_facts LEFT JOIN stored_products USING (product_key)
