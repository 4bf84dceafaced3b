-- The facts that the rows of a relation named incoming become, with their versions.
SELECT * REPLACE (
           ${order_day} AS order_date,
           if(product_id IS NULL, NULL, product_name) AS product_name,
           if(product_id IS NULL, NULL, category) AS category,
           if(product_id IS NULL, NULL, price) AS price
       ),
       ${line_total} AS total_price, if(product_id IS NULL, NULL, ${version_key}) AS product_key
FROM incoming
