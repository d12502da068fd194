WITH periods AS (
    SELECT scale, period_start, sum(total_price)::DECIMAL(20,2) AS revenue, sum(quantity)::BIGINT AS quantity,
           count(DISTINCT (client_id, day)) AS n, count(DISTINCT client_id) AS client_count, count(DISTINCT product_id) AS product_count
    FROM (${purchases_at_scales}) GROUP BY ALL
)
SELECT scale, period_start, revenue, quantity, n AS orders, client_count, product_count, ${revenue_over_n} AS avg_order_value,
       (SELECT (p.revenue - b.revenue)::DOUBLE / nullif(b.revenue, 0) FROM periods b
        WHERE b.scale = p.scale AND b.period_start = date_trunc(p.scale, p.period_start - 1)) AS growth
FROM periods p
