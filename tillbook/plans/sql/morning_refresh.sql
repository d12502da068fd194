WITH sales AS (
    SELECT *, purchase_datetime::DATE AS day, date_trunc('month', purchase_datetime)::DATE AS month, month AS period, 0 AS grp
    FROM (${load_yesterday}) WHERE day BETWEEN '2022-01-01' AND '2024-04-01'
), labelled AS (
    SELECT 'abc_xyz' AS dataset, abc_quantity || abc_total_price || xyz_category AS label, total_revenue AS revenue
    FROM (${product_classes})
    UNION ALL SELECT 'rfm_scores', segment, NULL FROM (${client_scores})
    UNION ALL SELECT 'cohort_rows', strftime(min(day) OVER (PARTITION BY client_id), '%Y-%m'), NULL FROM sales
    UNION ALL SELECT 'ltv_by_cohort', strftime(cohort, '%Y-%m'), revenue FROM (${ltv_cells})
)
SELECT dataset, label, count(*) AS row_count, sum(revenue)::DECIMAL(20,2) AS revenue FROM labelled GROUP BY ALL
