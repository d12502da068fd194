WITH records AS (${file_records})
SELECT * FROM (${checked_records}) WHERE len(reject_reasons) = 0
