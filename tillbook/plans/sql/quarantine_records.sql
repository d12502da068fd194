WITH records AS (SELECT * FROM raw_purchases)
SELECT unnest(raw), reject_reasons FROM (${checked_records}) WHERE len(reject_reasons) > 0
