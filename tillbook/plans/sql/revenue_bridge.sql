WITH sales AS (
    SELECT product_id, month, sum(quantity) AS q1, sum(total_price) AS r1 FROM (${dated_purchases}) GROUP BY ALL
), earlier AS (
    SELECT product_id, (month + INTERVAL 1 MONTH)::DATE AS month, q1 AS q0, r1 AS r0 FROM sales
), changes AS (
    SELECT *, (sign(q1 - q0) * ((abs(q1 - q0) * (r0 * 200)::HUGEINT + q0) // (2 * q0)))::BIGINT * 0.01 AS volume
    FROM sales FULL JOIN earlier USING (product_id, month)
), calendar AS (
    SELECT unnest(generate_series(min(month) + INTERVAL 1 MONTH, max(month), INTERVAL 1 MONTH))::DATE AS month FROM sales
)
SELECT month, coalesce(sum(r0), 0)::DECIMAL(20,2) AS previous_revenue,
       coalesce(sum(r1) FILTER (r0 IS NULL), 0)::DECIMAL(20,2) AS entered,
       coalesce(sum(r0) FILTER (r1 IS NULL), 0)::DECIMAL(20,2) AS exited,
       coalesce(sum(volume), 0)::DECIMAL(20,2) AS volume_effect,
       coalesce(sum(r1 - r0 - volume), 0)::DECIMAL(20,2) AS price_effect, coalesce(sum(r1), 0)::DECIMAL(20,2) AS revenue
FROM calendar LEFT JOIN changes USING (month) GROUP BY month
