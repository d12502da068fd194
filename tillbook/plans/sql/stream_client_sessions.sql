WITH pauses AS (
    SELECT *, purchase_datetime > lag(purchase_datetime) OVER (PARTITION BY client_id ORDER BY purchase_datetime) + INTERVAL 30 MINUTE AS opens
    FROM purchases
)
SELECT client_id, min(purchase_datetime) AS session_start, max(purchase_datetime) AS session_end, count(*) AS row_count,
       count(DISTINCT product_id) AS product_count, sum(total_price)::DECIMAL(20,2) AS revenue
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_id ORDER BY purchase_datetime) AS visit FROM pauses)
GROUP BY client_id, visit
