SELECT * EXCLUDE (copies), (sum(copies) OVER same_order)::BIGINT AS copy_count,
       count(*) OVER same_order AS variant_count
FROM (SELECT *, count(*) AS copies FROM raw_sales WHERE order_id IS NOT NULL GROUP BY ALL)
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY (user_id IS NULL)::INT + (product_id IS NULL)::INT + (product_name IS NULL)::INT
           + (category IS NULL)::INT + (price IS NULL)::INT + (quantity IS NULL)::INT
           + (order_date IS NULL)::INT + (city IS NULL)::INT,
             user_id, product_id, product_name, category, price, quantity, order_date, city
) = 1
