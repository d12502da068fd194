WITH visits AS (SELECT DISTINCT client_id, purchase_datetime::DATE AS bought FROM purchases), calendar AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS day FROM visits
)
SELECT day, count(DISTINCT client_id) FILTER (bought = day) AS clients_1d,
       count(DISTINCT client_id) FILTER (bought > day - 7) AS clients_7d, count(DISTINCT client_id) AS clients_30d,
       clients_1d / nullif(clients_30d, 0) AS stickiness
FROM calendar LEFT JOIN visits ON bought BETWEEN day - 29 AND day GROUP BY day
