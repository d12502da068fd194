WITH clients AS (SELECT list_sort(list(DISTINCT purchase_datetime::DATE)) AS days FROM purchases GROUP BY client_id), waits AS (
    SELECT date_trunc('quarter', days[1])::DATE AS cohort, len(days) > 1 AS came_back,
           (coalesce(days[2], (SELECT max(purchase_datetime)::DATE FROM purchases)) - days[1])::INTEGER AS wait_days
    FROM clients
), counts AS (
    SELECT cohort, wait_days, (sum(count(*)) OVER (PARTITION BY cohort ORDER BY wait_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (came_back) AS returned, count(*) FILTER (NOT came_back) AS censored
    FROM waits GROUP BY cohort, wait_days
)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY cohort ORDER BY wait_days) AS survival FROM counts
