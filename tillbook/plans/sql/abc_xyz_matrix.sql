WITH classes AS (${abc_xyz}), grid AS (
    SELECT *, unnest(['X', 'Y', 'Z']) AS xyz_category FROM (SELECT unnest(['A', 'B', 'C']) AS abc_total_price)
)
SELECT abc_total_price, xyz_category, count(product_id) AS product_count, coalesce(sum(total_quantity), 0)::BIGINT AS quantity,
       coalesce(sum(total_revenue), 0)::DECIMAL(20,2) AS revenue,
       coalesce(sum(total_revenue)::DOUBLE / (SELECT sum(total_revenue) FROM classes), 0) AS revenue_share
FROM grid LEFT JOIN classes USING (abc_total_price, xyz_category) GROUP BY abc_total_price, xyz_category
