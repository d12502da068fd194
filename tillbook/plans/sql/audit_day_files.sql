WITH names AS (
    SELECT file_id, f.request_date, len(elements) AS size,
           list_distinct(flatten([json_keys(element) FOR element IN elements])) AS seen,
           ['client_id', 'gender', 'product_id', 'quantity', 'price_per_item', 'discount_per_item', 'total_price',
            'purchase_datetime', 'purchase_time_as_seconds_from_midnight'] AS expected
    FROM day_files f LEFT JOIN (${readable_files}) USING (file_id)
), compared AS (
    SELECT *, if(size > 0, list_sort([name FOR name IN expected IF NOT list_contains(seen, name)]), []) AS missing_fields,
              if(size > 0, list_sort([name FOR name IN seen IF NOT list_contains(expected, name)]), []) AS extra_fields
    FROM names
)
SELECT file_id, request_date,
       CASE WHEN size IS NULL THEN 'unreadable' WHEN size = 0 THEN 'empty'
            WHEN len(missing_fields) > 0 THEN 'schema_error' ELSE 'ok' END AS status,
       coalesce(size, 0) AS record_count, missing_fields, extra_fields
FROM compared
