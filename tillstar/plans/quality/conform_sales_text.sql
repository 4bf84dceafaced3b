WITH products AS (
    SELECT *, regexp_replace(trim(lower(nfc_normalize(product_id)), ' '), ' +', ' ', 'g') AS plain
    FROM product_catalog QUALIFY row_number() OVER (PARTITION BY plain ORDER BY product_id) = 1
), cities AS (
    SELECT *, regexp_replace(trim(lower(nfc_normalize(city)), ' '), ' +', ' ', 'g') AS plain
    FROM city_list QUALIFY row_number() OVER (PARTITION BY plain ORDER BY city) = 1
)
SELECT order_id, user_id, coalesce(p.product_id, s.product_id) AS product_id,
       coalesce(p.product_name, s.product_name) AS product_name,
       coalesce(p.category, s.category) AS category, price, quantity, order_date,
       coalesce(c.city, s.city) AS city,
       p.plain IS NOT NULL AS product_listed, c.plain IS NOT NULL AS city_listed
FROM raw_sales s
LEFT JOIN products p
       ON p.plain = regexp_replace(trim(lower(nfc_normalize(s.product_id)), ' '), ' +', ' ', 'g')
LEFT JOIN cities c
       ON c.plain = regexp_replace(trim(lower(nfc_normalize(s.city)), ' '), ' +', ' ', 'g')
