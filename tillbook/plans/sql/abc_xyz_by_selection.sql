WITH sales AS (
    SELECT p.* REPLACE (selection_id AS grp), period_start AS period
    FROM (${purchases_at_scales}) p JOIN (${usable_selections}) s ON p.scale = s.scale AND day BETWEEN first_day AND last_day
)
SELECT grp AS selection_id, * EXCLUDE (grp) FROM (${product_classes})
