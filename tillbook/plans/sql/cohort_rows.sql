SELECT client_id, min(day) OVER (PARTITION BY client_id) AS purchase_min_date, day AS purchase_date
FROM (${purchases_of_2023}) ORDER BY client_id, day
