WITH sales AS (${selected_purchases})
SELECT grp AS selection_id, * EXCLUDE (grp) FROM (${ltv_cells})
