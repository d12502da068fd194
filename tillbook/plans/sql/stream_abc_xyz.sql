WITH sales AS (SELECT *, date_trunc('week', purchase_datetime) AS period, 0 AS grp FROM (${accepted_raw}))
SELECT * EXCLUDE (grp) FROM (${product_classes})
