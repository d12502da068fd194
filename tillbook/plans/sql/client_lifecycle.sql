WITH active AS (
    SELECT client_id, month, sum(total_price) AS revenue, min(month) OVER (PARTITION BY client_id) AS cohort
    FROM (${dated_purchases}) GROUP BY client_id, month
), earlier AS (
    SELECT client_id, (month + INTERVAL 1 MONTH)::DATE AS month, revenue AS previous FROM active
), statuses AS (
    SELECT *, CASE WHEN revenue IS NULL THEN 'lapsed' WHEN previous IS NOT NULL THEN 'retained'
                   WHEN month = cohort THEN 'new' ELSE 'returned' END AS status
    FROM active FULL JOIN earlier USING (client_id, month)
), grid AS (
    SELECT month, unnest(['new', 'retained', 'returned', 'lapsed']) AS status
    FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM active)
)
SELECT month, status, count(client_id) AS client_count, coalesce(sum(revenue), 0)::DECIMAL(20,2) AS revenue,
       coalesce(sum(previous), 0)::DECIMAL(20,2) AS previous_revenue
FROM grid LEFT JOIN statuses USING (month, status) GROUP BY ALL
