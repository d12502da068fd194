WITH sales AS (
    SELECT * REPLACE (date_trunc('quarter', day)::DATE AS grp), month AS period FROM (${dated_purchases})
), quarters AS (
    SELECT grp AS quarter, product_id, abc_total_price AS class, sum(total_price) AS revenue
    FROM sales LEFT JOIN (${product_classes}) USING (grp, product_id) GROUP BY ALL
)
SELECT quarter, product_id, coalesce(a.class, 'none') AS previous_class, coalesce(b.class, 'none') AS current_class,
       coalesce(a.revenue, 0)::DECIMAL(20,2) AS previous_revenue, coalesce(b.revenue, 0)::DECIMAL(20,2) AS current_revenue
FROM (SELECT * REPLACE ((quarter + INTERVAL 3 MONTH)::DATE AS quarter) FROM quarters) a
FULL JOIN quarters b USING (quarter, product_id)
WHERE a.class IS DISTINCT FROM b.class AND quarter > (SELECT min(grp) FROM sales) AND quarter <= (SELECT max(grp) FROM sales)
