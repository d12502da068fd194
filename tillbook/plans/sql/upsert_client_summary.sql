SELECT client_id, min(day) AS first_order_date, max(day) AS last_order_date, count(DISTINCT day) AS frequency,
       count(*) AS row_count, sum(total_price)::DECIMAL(20,2) AS monetary,
       CASE count(*) FILTER (created_at >= '2024-01-01') WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS change
FROM (${dated_purchases}) GROUP BY client_id
