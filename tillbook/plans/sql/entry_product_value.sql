WITH sales AS (SELECT *, min(day) OVER (PARTITION BY client_id) AS first_day FROM (${dated_purchases})), entries AS (
    SELECT unnest(list(DISTINCT product_id) FILTER (day = first_day)) AS product_id,
           max(day) > first_day AS repeats, sum(total_price) AS spent
    FROM sales WHERE day < first_day + 180 AND first_day + 179 <= (SELECT max(day) FROM sales)
    GROUP BY client_id, first_day
), products AS (
    SELECT product_id, count(*) AS n, count(*) FILTER (repeats) AS repeat_clients, sum(spent)::DECIMAL(20,2) AS revenue
    FROM entries GROUP BY product_id
)
SELECT product_id, n AS client_count, repeat_clients, revenue, ${revenue_over_n} AS avg_revenue FROM products
