WITH sales AS (SELECT *, month AS period FROM (${purchases_of_2023}))
SELECT * EXCLUDE (grp) FROM (${product_classes}) ORDER BY total_revenue DESC, product_id
