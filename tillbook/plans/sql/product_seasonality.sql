WITH sold AS (
    SELECT product_id, month, sum(total_price) AS revenue FROM (${dated_purchases}) GROUP BY ALL
), calendar AS (
    SELECT product_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM sold GROUP BY product_id HAVING datediff('month', min(sold.month), max(sold.month)) >= 23 AND sum(revenue) > 0
), series AS (
    SELECT product_id, month, coalesce(revenue, 0)::DOUBLE AS value,
           lag(value, 12) OVER (PARTITION BY product_id ORDER BY month) AS earlier
    FROM calendar LEFT JOIN sold USING (product_id, month)
), repeats AS (
    SELECT product_id,
           CASE WHEN min(value) = max(value) OR min(earlier) = max(earlier) THEN NULL
                WHEN abs(corr(value, earlier)) < 1e-9 THEN 0
                ELSE corr(value, earlier) END AS year_correlation
    FROM series WHERE earlier IS NOT NULL GROUP BY ALL
), seasons AS (
    SELECT product_id, month(month)::INTEGER AS month_of_year, avg(value) AS mean_revenue FROM series GROUP BY ALL
)
SELECT seasons.*, mean_revenue / avg(mean_revenue) OVER (PARTITION BY product_id) AS seasonal_index, year_correlation
FROM seasons JOIN repeats USING (product_id)
