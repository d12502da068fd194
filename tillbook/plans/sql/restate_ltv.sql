WITH was AS (
    WITH sales AS (SELECT * FROM (${dated_purchases}) WHERE created_at IS NULL OR created_at < '2024-01-01')
    SELECT cohort, month, revenue AS old_revenue, unique_clients_count AS old_clients FROM (${ltv_cells})
), now AS (
    WITH sales AS (${dated_purchases})
    SELECT cohort, month, revenue AS new_revenue, unique_clients_count AS new_clients FROM (${ltv_cells})
)
SELECT cohort, month, CASE WHEN old_clients IS NULL THEN 'insert' WHEN new_clients IS NULL THEN 'delete' ELSE 'update' END AS change,
       old_revenue, new_revenue, old_clients, new_clients
FROM was FULL JOIN now USING (cohort, month)
WHERE old_revenue IS DISTINCT FROM new_revenue OR old_clients IS DISTINCT FROM new_clients
