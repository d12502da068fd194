-- Cohort LTV of the table `sales`, for each `grp`. The average is rounded half up in whole cents.
WITH cells AS (
    SELECT grp, cohort, month, sum(total_price)::DECIMAL(20,2) AS revenue, count(DISTINCT client_id) AS n
    FROM (SELECT *, min(month) OVER (PARTITION BY grp, client_id) AS cohort FROM sales) GROUP BY ALL
)
SELECT grp, cohort, month, revenue, n AS unique_clients_count, ${revenue_over_n} AS avg_revenue FROM cells
