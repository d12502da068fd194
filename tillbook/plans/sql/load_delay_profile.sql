WITH delays AS (
    SELECT month, (created_at::DATE - day)::INTEGER AS delay_days, count(*) AS row_count, sum(total_price)::DECIMAL(20,2) AS revenue
    FROM (${dated_purchases}) WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT *, sum(row_count) OVER (PARTITION BY month ORDER BY delay_days) / sum(row_count) OVER (PARTITION BY month) AS loaded_share
FROM delays
