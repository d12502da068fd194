WITH sold AS (SELECT product_id, day, sum(quantity) AS quantity FROM (${purchases_of_2023}) GROUP BY ALL), calendar AS (
    SELECT product_id, unnest(generate_series(min(day), DATE '2023-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM sold GROUP BY product_id
), demand AS (
    SELECT product_id, avg(coalesce(quantity, 0)) AS daily_mean, stddev_samp(coalesce(quantity, 0)) AS daily_stddev
    FROM calendar LEFT JOIN sold USING (product_id, day) GROUP BY product_id
)
-- The factors are the normal quantiles of 98%, 95% and 90%.
SELECT product_id, abc_total_price, xyz_category, daily_mean, daily_stddev,
       CASE abc_total_price WHEN 'A' THEN 2.053748910632 WHEN 'B' THEN 1.644853626951 ELSE 1.281551565545 END
           * daily_stddev * sqrt(14) AS safety_stock,
       daily_mean * 14 + safety_stock AS reorder_point
FROM (${abc_xyz}) JOIN demand USING (product_id)
