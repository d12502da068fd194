WITH sales AS (${dated_purchases}), cells AS (${ltv_cells}), grid AS (
    SELECT cohort, unique_clients_count AS cohort_size,
           unnest(generate_series(0, datediff('month', cohort, (SELECT max(month) FROM cells))))::INTEGER AS month_offset
    FROM cells WHERE month = cohort
)
SELECT g.cohort, month_offset, cohort_size, coalesce(unique_clients_count, 0) AS active_clients,
       coalesce(revenue, 0)::DECIMAL(20,2) AS revenue
FROM grid g LEFT JOIN cells c ON c.cohort = g.cohort AND datediff('month', c.cohort, c.month) = month_offset
