WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support, max(basket) OVER () AS baskets
    FROM ${basket_members}
)
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS place,
       b.product_id AS partner_id, count(*) AS basket_count, count(*) / a.support AS confidence,
       count(*) / a.support / (b.support / b.baskets) AS lift
FROM members a JOIN members b ON a.basket = b.basket AND a.product_id <> b.product_id
GROUP BY a.product_id, a.support, b.product_id, b.support, b.baskets
HAVING count(*) >= 3
QUALIFY place <= 5
