WITH records AS (SELECT * FROM raw_purchases), days AS (
    SELECT request_date, count(*) AS read_count, count(*) FILTER (len(reject_reasons) > 0) AS rejected_count
    FROM (${checked_records}) GROUP BY request_date
)
SELECT *, rejected_count / read_count AS reject_share, sum(rejected_count) OVER week / sum(read_count) OVER week AS baseline_share,
       coalesce(rejected_count * sum(read_count) OVER week > 2 * read_count * sum(rejected_count) OVER week, false) AS alert
FROM days WINDOW week AS (ORDER BY request_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
