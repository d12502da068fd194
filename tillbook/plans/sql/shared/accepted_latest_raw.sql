WITH records AS (SELECT * FROM raw_purchases QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_date))
SELECT * FROM (${checked_records}) WHERE len(reject_reasons) = 0
