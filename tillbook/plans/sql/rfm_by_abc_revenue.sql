WITH cells AS (
    SELECT concat(R, F, M) AS segment, coalesce(abc_total_price || xyz_category, 'none') AS product_class,
           count(*) AS row_count, count(DISTINCT client_id) AS client_count, sum(total_price)::DECIMAL(20,2) AS revenue
    FROM (${purchases_of_2023}) JOIN (${rfm_scores}) USING (client_id) LEFT JOIN (${abc_xyz}) USING (product_id)
    GROUP BY ALL
)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY segment), 0) AS segment_share FROM cells
