WITH so_far AS (
    SELECT cohort, month_offset, cohort_size AS n, t.revenue AS monthly,
           (sum(t.revenue) OVER (PARTITION BY cohort ORDER BY month_offset))::DECIMAL(20,2) AS revenue
    FROM (${cohort_triangle}) t
), averaged AS (SELECT *, ${revenue_over_n} AS ltv FROM so_far)
SELECT cohort, month_offset, n AS cohort_size, monthly AS revenue, a.revenue AS cumulative_revenue, ltv FROM averaged a
