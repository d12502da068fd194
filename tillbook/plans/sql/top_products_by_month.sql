WITH ranked AS (
    SELECT month, product_id, sum(total_price)::DECIMAL(20,2) AS revenue, sum(sum(total_price)) OVER (PARTITION BY month) AS total,
           row_number() OVER (PARTITION BY month ORDER BY sum(total_price) DESC, product_id) AS place
    FROM (${dated_purchases}) GROUP BY month, product_id
)
SELECT r.month, r.place::INTEGER AS revenue_rank, r.product_id, r.revenue,
       r.revenue::DOUBLE / nullif(r.total, 0) AS revenue_share, b.place AS previous_rank
FROM ranked r LEFT JOIN ranked b ON b.product_id = r.product_id AND b.month = r.month - INTERVAL 1 MONTH
WHERE r.place <= 20
