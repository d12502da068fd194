WITH records AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM purchases) + row_number() OVER (ORDER BY request_date, file_id, position) AS id
    FROM (${file_records})
)
SELECT id, request_date, file_id, position FROM (${checked_records}) WHERE len(reject_reasons) = 0
