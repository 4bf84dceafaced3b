-- Lists every subset of every basket, so it suits small baskets only.
WITH RECURSIVE members AS ${basket_members},
subsets AS (
    SELECT basket, [product_id] AS products FROM members
    UNION ALL
    SELECT basket, list_append(products, product_id)
    FROM subsets JOIN members USING (basket) WHERE product_id > products[-1]
)
SELECT array_to_string(products, '|') AS product_set, len(products)::INT AS set_size,
       count(*) AS basket_count, count(*) / (SELECT max(basket) FROM members) AS support
FROM subsets WHERE len(products) > 1
GROUP BY products HAVING count(*) >= 3 AND count(*) * 10000 >= (SELECT max(basket) FROM members)
