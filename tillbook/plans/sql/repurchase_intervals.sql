WITH gaps AS (
    SELECT client_id, least(row_number() OVER client, 10)::INTEGER AS order_number, (day - lag(day) OVER client)::INTEGER AS days
    FROM (SELECT DISTINCT client_id, purchase_datetime::DATE AS day FROM purchases)
    WINDOW client AS (PARTITION BY client_id ORDER BY day)
)
SELECT order_number, count(*) AS gap_count, count(DISTINCT client_id) AS client_count, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days, list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days
FROM gaps WHERE order_number > 1 GROUP BY order_number
