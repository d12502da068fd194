WITH points AS (
    SELECT product_id, discount_per_item::DOUBLE / price_per_item::DOUBLE AS x, ln(quantity) AS y
    FROM purchases WHERE price_per_item > 0 AND discount_per_item IS NOT NULL
), fits AS (
    SELECT product_id, count(*) AS row_count, count(DISTINCT y) = 1 AS flat, if(flat, 0, regr_slope(y, x)) AS b,
           if(flat, min(y), regr_intercept(y, x)) AS a, if(flat, NULL, regr_r2(y, x)) AS r2
    FROM points GROUP BY product_id HAVING count(*) >= 10 AND bool_or(x = 0) AND bool_or(x > 0)
)
SELECT product_id, row_count, if(abs(b) < 1e-9, 0, b) AS slope, if(abs(a) < 1e-9, 0, a) AS intercept, if(r2 < 1e-9, 0, r2) AS r_squared
FROM fits
