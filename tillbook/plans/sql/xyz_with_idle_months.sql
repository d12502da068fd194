WITH months AS (
    SELECT product_id, month(day) AS number, (sum(total_price) * 100)::HUGEINT AS cents FROM (${purchases_of_2023}) GROUP BY ALL
), grid AS (
    SELECT product_id, unnest(generate_series(min(number), 12)) AS number FROM months GROUP BY product_id HAVING count(*) >= 2
), series AS (
    SELECT product_id, 'active' AS kind, cents FROM grid JOIN months USING (product_id, number)
    UNION ALL SELECT product_id, 'all', coalesce(cents, 0) FROM grid LEFT JOIN months USING (product_id, number)
), sums AS (
    SELECT product_id, kind, count(*) AS n, sum(cents) * sum(cents) AS square, sum(cents * cents) AS squares,
           if(sum(cents) > 0, stddev_samp(cents) / avg(cents), 1) AS variation
    FROM series GROUP BY ALL
), classed AS (
    SELECT *, CASE WHEN square = 0 THEN 'Z' WHEN 100 * n * (n * squares - square) <= (n - 1) * square THEN 'X'
                   WHEN 16 * n * (n * squares - square) <= (n - 1) * square THEN 'Y' ELSE 'Z' END AS class
    FROM sums
)
SELECT a.product_id, a.n AS active_months, b.n - a.n AS idle_months, a.variation AS variation_active,
       b.variation AS variation_all, a.class AS xyz_active, b.class AS xyz_all
FROM classed a JOIN classed b ON a.product_id = b.product_id AND a.kind = 'active' AND b.kind = 'all'
