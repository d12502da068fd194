WITH missing AS (
    SELECT day, day - (row_number() OVER (ORDER BY day))::INTEGER AS gap
    FROM (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS day)
    WHERE day NOT IN (SELECT purchase_datetime::DATE FROM purchases)
), taken AS (
    SELECT file_id, request_date AS day FROM day_files QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_date)
)
SELECT day AS missing_date, min(day) OVER (PARTITION BY gap) AS gap_start, (count(*) OVER (PARTITION BY gap))::INTEGER AS gap_days,
       count(DISTINCT file_id) AS file_count, count(total_price) AS rows_added,
       coalesce(sum(total_price), 0)::DECIMAL(20,2) AS revenue_added
FROM missing LEFT JOIN taken USING (day) LEFT JOIN (${accepted_landed}) USING (file_id)
GROUP BY day, gap
