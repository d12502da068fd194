WITH products AS (
    SELECT product_id, sum(quantity)::BIGINT AS total_quantity, sum(total_price)::DECIMAL(20,2) AS total_revenue
    FROM (${purchases_of_2023}) GROUP BY product_id HAVING min(month) < max(month)
)
SELECT *,
       (SELECT sum(if(o.total_quantity >= p.total_quantity, o.total_quantity, 0)) / sum(o.total_quantity) FROM products o)
           AS quantity_cumulative,
       (SELECT sum(if(o.total_revenue >= p.total_revenue, o.total_revenue, 0))::DOUBLE / nullif(sum(o.total_revenue), 0) FROM products o)
           AS revenue_cumulative,
       rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank
FROM products p
