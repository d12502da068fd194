WITH sales AS (${purchases_of_2023})
SELECT * EXCLUDE (grp) FROM (${ltv_cells}) ORDER BY cohort, month
