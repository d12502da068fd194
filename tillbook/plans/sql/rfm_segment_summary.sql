WITH sales AS (${purchases_of_2023})
SELECT segment, count(*) AS client_count, sum(monetary)::DECIMAL(20,2) AS revenue,
       sum(monetary)::DOUBLE / (SELECT nullif(sum(total_price), 0) FROM sales) AS revenue_share,
       avg(frequency) AS avg_frequency, avg(DATE '2023-12-31' - last_order_date) AS avg_recency_days
FROM (${client_scores}) GROUP BY segment
