-- ABC/XYZ of the table `sales`, for each `grp`, with steadiness measured between its `period`s.
WITH periods AS (
    SELECT grp, product_id, sum(quantity) AS quantity, sum(discount_per_item) AS discount,
           sum(total_price) AS revenue, (sum(total_price) * 100)::HUGEINT AS cents
    FROM sales GROUP BY grp, product_id, period
), products AS (
    SELECT grp, product_id, sum(quantity) AS quantity, sum(revenue) AS revenue, sum(discount) AS discount,
           count(*) AS n, if(sum(revenue) > 0, stddev_samp(revenue) / avg(revenue), 1) AS variation,
           sum(cents) * sum(cents) AS square, count(*) * sum(cents * cents) - sum(cents) * sum(cents) AS spread
    FROM periods GROUP BY grp, product_id HAVING count(*) >= 2
), held AS (
    SELECT *, sum(quantity) OVER (PARTITION BY grp ORDER BY quantity DESC) AS quantity_held,
              sum(quantity) OVER (PARTITION BY grp) AS all_quantity,
              sum(revenue) OVER (PARTITION BY grp ORDER BY revenue DESC) AS revenue_held,
              sum(revenue) OVER (PARTITION BY grp) AS all_revenue
    FROM products
)
SELECT grp, product_id, quantity::BIGINT AS total_quantity, revenue::DECIMAL(20,2) AS total_revenue,
       discount::DECIMAL(20,2) AS discount, variation AS variation_coefficient,
       CASE WHEN quantity_held * 100 <= all_quantity * 80 THEN 'A'
            WHEN quantity_held * 100 <= all_quantity * 95 THEN 'B' ELSE 'C' END AS abc_quantity,
       CASE WHEN all_revenue = 0 THEN NULL
            WHEN revenue_held * 100 <= all_revenue * 80 THEN 'A'
            WHEN revenue_held * 100 <= all_revenue * 95 THEN 'B' ELSE 'C' END AS abc_total_price,
       CASE WHEN revenue = 0 THEN 'Z'
            WHEN 100 * n * spread <= (n - 1) * square THEN 'X'
            WHEN 16 * n * spread <= (n - 1) * square THEN 'Y' ELSE 'Z' END AS xyz_category,
       n AS active_months
FROM held
