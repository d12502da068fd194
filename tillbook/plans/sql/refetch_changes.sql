WITH days AS (
    SELECT request_date, min(fetched_at) AS first_fetch, max(fetched_at) AS latest_fetch
    FROM raw_purchases GROUP BY request_date HAVING first_fetch < latest_fetch
), valid AS (
    SELECT * FROM (${accepted_raw}) JOIN days USING (request_date)
), was AS (
    SELECT request_date, ${purchase_values} FROM valid WHERE fetched_at = first_fetch
), now AS (
    SELECT request_date, ${purchase_values} FROM valid WHERE fetched_at = latest_fetch
), changes AS (
    SELECT *, 0 AS sign FROM (FROM was INTERSECT ALL FROM now)
    UNION ALL SELECT *, -1 FROM (FROM was EXCEPT ALL FROM now)
    UNION ALL SELECT *, 1 FROM (FROM now EXCEPT ALL FROM was)
)
SELECT request_date, first_fetch, latest_fetch, count(*) FILTER (sign = 0) AS kept_rows,
       count(*) FILTER (sign = -1) AS dropped_rows, count(*) FILTER (sign = 1) AS added_rows,
       coalesce(sum(sign * total_price), 0)::DECIMAL(20,2) AS revenue_change
FROM days LEFT JOIN changes USING (request_date) GROUP BY ALL
