WITH records AS (
    SELECT *, row_number() OVER (ORDER BY request_date, file_id, position) AS id
    FROM (${file_records}) WHERE request_date BETWEEN '2022-01-01' AND '2024-04-02'
)
SELECT id, request_date, ${purchase_values}, purchase_datetime::DATE AS purchase_date
FROM (${checked_records}) WHERE len(reject_reasons) = 0
