WITH sales AS (SELECT * FROM (${dated_purchases}) WHERE day <= '2024-04-02'), best AS (
    SELECT *, (DATE '2024-04-02' - last_order_date)::INTEGER AS silent_days, last_order_date - first_order_date AS active
    FROM (${client_scores}) WHERE M = 1 AND frequency >= 3
), overdue AS (
    SELECT *, monetary::DECIMAL(30,2) * (silent_days * (frequency - 1)) AS revenue, active * frequency AS n
    FROM best WHERE silent_days * (frequency - 1) > 3 * active
)
SELECT client_id, segment, last_order_date, frequency, monetary, silent_days,
       active / (frequency - 1) AS usual_pause_days, ${revenue_over_n} AS missed_revenue
FROM overdue
