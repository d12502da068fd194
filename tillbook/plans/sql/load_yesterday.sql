WITH records AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM purchases) + row_number() OVER (ORDER BY file_id, position) AS id
    FROM (${file_records}) WHERE request_date = '2024-04-01'
)
SELECT id, ${purchase_values}, false AS is_new FROM purchases
UNION ALL
SELECT id, ${purchase_values}, true FROM (${checked_records}) WHERE len(reject_reasons) = 0
