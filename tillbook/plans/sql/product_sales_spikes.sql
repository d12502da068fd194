WITH days AS (SELECT product_id, day, sum(quantity) AS quantity FROM (${dated_purchases}) GROUP BY ALL), baselines AS (
    SELECT d.product_id, d.day, d.quantity, coalesce(b.quantity, 0) AS earlier
    FROM (SELECT *, unnest(generate_series(1, 28))::INTEGER AS back FROM days) d
    LEFT JOIN days b ON b.product_id = d.product_id AND b.day = d.day - back
)
SELECT product_id, day, quantity::BIGINT AS quantity, avg(earlier) AS baseline_mean, stddev_samp(earlier) AS baseline_stddev
FROM baselines GROUP BY product_id, day, quantity
HAVING count(*) FILTER (earlier > 0) >= 7 AND 28 * quantity > sum(earlier)
   AND 3 * (28 * quantity - sum(earlier)) * (28 * quantity - sum(earlier)) > 28 * (28 * sum(earlier * earlier) - sum(earlier) * sum(earlier))
