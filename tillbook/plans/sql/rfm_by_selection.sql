WITH sales AS (${selected_purchases})
SELECT grp AS selection_id, client_id, first_order_date, R, F, M FROM (${client_scores})
