WITH sales AS (${purchases_of_2023})
SELECT client_id, first_order_date, R, F, M FROM (${client_scores}) ORDER BY segment DESC, client_id
