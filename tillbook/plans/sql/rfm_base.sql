WITH sales AS (${dated_purchases})
SELECT client_id, first_order_date, (DATE '2024-04-02' - last_order_date)::INTEGER AS recency_days, frequency, monetary,
       (sum(monetary) OVER (ORDER BY monetary DESC))::DOUBLE / nullif(sum(monetary) OVER (), 0) AS monetary_cumulative
FROM (${client_scores})
