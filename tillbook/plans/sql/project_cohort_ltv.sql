WITH cells AS (SELECT *, revenue::DOUBLE / cohort_size AS v FROM (${cohort_triangle})), fit AS (
    SELECT regr_intercept(ln(v), ln(month_offset)) AS a, regr_slope(ln(v), ln(month_offset)) AS b
    FROM cells WHERE month_offset >= 1 AND v > 0 HAVING count(DISTINCT month_offset) >= 2
), observed AS (
    SELECT cohort, cohort_size, count(*)::INTEGER AS observed_months, sum(v) AS observed_ltv,
           (SELECT a FROM fit) AS a, (SELECT b FROM fit) AS decay
    FROM cells WHERE month_offset < 36 GROUP BY cohort, cohort_size
)
SELECT cohort, cohort_size, observed_months, observed_ltv,
       observed_ltv + exp(a) * coalesce(list_sum([pow(age, decay) FOR age IN range(observed_months, 36)]), 0) AS projected_ltv, decay
FROM observed
