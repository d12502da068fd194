SELECT p.* REPLACE (selection_id AS grp), scale
FROM (${dated_purchases}) p JOIN (${usable_selections}) ON day BETWEEN first_day AND last_day
