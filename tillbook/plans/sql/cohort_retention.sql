SELECT * EXCLUDE (revenue), active_clients / cohort_size AS retention FROM (${cohort_triangle})
