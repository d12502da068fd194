WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY ${purchase_values} ORDER BY id) > 1 AS is_copy FROM (${dated_purchases})
)
SELECT created_at::DATE AS load_date, count(*) AS loaded_rows, count(*) FILTER (is_copy) AS copy_rows,
       (sum(total_price) FILTER (is_copy))::DECIMAL(20,2) AS copy_revenue,
       min(day) FILTER (is_copy) AS first_doubled_date, max(day) FILTER (is_copy) AS last_doubled_date,
       copy_rows / loaded_rows AS copy_share
FROM marked GROUP BY load_date HAVING copy_rows > 0
