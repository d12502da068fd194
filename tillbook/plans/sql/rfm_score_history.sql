WITH sales AS (
    SELECT p.* REPLACE (scoring::DATE AS grp)
    FROM (${dated_purchases}) p
    JOIN generate_series(DATE '2023-04-01', DATE '2024-04-01', INTERVAL 1 MONTH) s(scoring)
      ON day >= scoring - INTERVAL 12 MONTH AND day < scoring
), starts AS (
    SELECT *, (lag(segment) OVER client = segment AND lag(grp) OVER client = grp - INTERVAL 1 MONTH) IS NOT TRUE AS opens
    FROM (${client_scores}) WINDOW client AS (PARTITION BY client_id ORDER BY grp)
)
SELECT client_id, min(grp) AS valid_from, (nullif(max(grp), DATE '2024-04-01') + INTERVAL 1 MONTH)::DATE AS valid_to, R, F, M
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY client_id ORDER BY grp) AS run FROM starts)
GROUP BY client_id, run, R, F, M
