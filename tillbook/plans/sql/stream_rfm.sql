WITH sales AS (${dated_purchases})
SELECT * EXCLUDE (grp, segment) FROM (${client_scores})
