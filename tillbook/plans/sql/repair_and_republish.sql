-- Group 0 is the table before the repair, and group 1 the table after it.
WITH taken AS (
    SELECT file_id FROM day_files
    WHERE request_date BETWEEN '2022-01-01' AND '2024-03-31'
      AND request_date NOT IN (SELECT purchase_datetime::DATE FROM purchases)
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_date)
), repaired AS (
    SELECT ${purchase_values} FROM purchases
    UNION SELECT ${purchase_values} FROM (${accepted_landed}) SEMI JOIN taken USING (file_id)
), sales AS (
    SELECT *, purchase_datetime::DATE AS day, date_trunc('month', purchase_datetime)::DATE AS month, month AS period
    FROM (SELECT ${purchase_values}, 0 AS grp FROM purchases UNION ALL SELECT *, 1 FROM repaired)
    WHERE day BETWEEN '2022-01-01' AND '2024-03-31'
), labelled AS (
    SELECT grp, 'abc_xyz' AS dataset, product_id::VARCHAR AS item, abc_quantity || abc_total_price || xyz_category AS label
    FROM (${product_classes})
    UNION ALL SELECT grp, 'rfm_scores', client_id::VARCHAR, segment FROM (${client_scores})
    UNION ALL SELECT grp, 'ltv_by_cohort', strftime(cohort, '%Y-%m/') || strftime(month, '%Y-%m'),
                     revenue || '/' || unique_clients_count
    FROM (${ltv_cells})
)
SELECT dataset, item, max(label) FILTER (grp = 0) AS old_label, max(label) FILTER (grp = 1) AS new_label
FROM labelled GROUP BY ALL HAVING old_label IS DISTINCT FROM new_label
