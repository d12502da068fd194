WITH records AS (SELECT * FROM raw_purchases)
SELECT * FROM (${checked_records}) WHERE len(reject_reasons) = 0
