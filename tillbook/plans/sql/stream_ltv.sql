WITH sales AS (SELECT *, date_trunc('month', purchase_datetime)::DATE AS month, 0 AS grp FROM (${accepted_landed}))
SELECT * EXCLUDE (grp) FROM (${ltv_cells})
