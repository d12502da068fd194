WITH sales AS (${dated_purchases}), totals AS (
    SELECT selection_id, first_day, last_day, coalesce(sum(total_price), 0)::DECIMAL(20,2) AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS quantity, count(DISTINCT client_id || ' ' || day) AS n,
           count(DISTINCT client_id) AS client_count, count(DISTINCT product_id) AS product_count
    FROM (${usable_selections}) LEFT JOIN sales ON day BETWEEN first_day AND last_day GROUP BY ALL
)
SELECT selection_id, revenue, quantity, n AS orders, client_count, product_count, ${revenue_over_n} AS avg_order_value,
       (SELECT coalesce(sum(total_price), 0) FROM sales WHERE first_day - day BETWEEN 1 AND last_day - first_day + 1)::DECIMAL(20,2)
           AS previous_revenue
FROM totals
