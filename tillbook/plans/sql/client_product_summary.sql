SELECT client_id, product_id, min(purchase_datetime) AS first_purchase, max(purchase_datetime) AS last_purchase,
       count(DISTINCT day) AS purchase_days, sum(quantity)::BIGINT AS quantity, sum(total_price)::DECIMAL(20,2) AS revenue,
       last(price_per_item ORDER BY purchase_datetime, id) AS last_price
FROM (${dated_purchases}) GROUP BY ALL
