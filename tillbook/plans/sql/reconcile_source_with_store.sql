WITH source AS (
    SELECT purchase_datetime::DATE AS purchase_date, product_id, count(*) AS n, sum(total_price) AS revenue
    FROM (${accepted_latest_raw}) GROUP BY ALL
), store AS (
    SELECT purchase_datetime::DATE AS purchase_date, product_id, count(*) AS n, sum(total_price) AS revenue
    FROM purchases GROUP BY ALL
)
SELECT purchase_date, product_id, coalesce(source.n, 0) AS source_rows, coalesce(store.n, 0) AS stored_rows,
       coalesce(source.revenue, 0)::DECIMAL(20,2) AS source_revenue, coalesce(store.revenue, 0)::DECIMAL(20,2) AS stored_revenue,
       CASE WHEN store.n IS NULL THEN 'only_source' WHEN source.n IS NULL THEN 'only_store'
            WHEN source.n = store.n AND source.revenue = store.revenue THEN 'equal' ELSE 'different' END AS status
FROM source FULL JOIN store USING (purchase_date, product_id)
WHERE purchase_date BETWEEN '2024-03-01' AND '2024-03-31'
