-- All purchases with their day and month, as one group.
SELECT *, purchase_datetime::DATE AS day, date_trunc('month', purchase_datetime)::DATE AS month, 0 AS grp
FROM purchases
