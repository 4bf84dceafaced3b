SELECT product_id, count(*) AS sale_count, count(DISTINCT price) AS price_count,
       round(regr_slope(ln(quantity), ln(price)), 6) + 0.0 AS elasticity,
       round(regr_intercept(ln(quantity), ln(price)), 6) + 0.0 AS intercept
FROM raw_sales WHERE product_id IS NOT NULL AND price > 0 AND quantity > 0
GROUP BY ALL HAVING sale_count >= 30 AND price_count >= 2
