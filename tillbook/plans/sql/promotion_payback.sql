WITH sold AS (
    SELECT product_id, date_trunc('week', purchase_datetime)::DATE AS week, sum(quantity) AS items,
           sum(total_price) AS paid, sum(coalesce(discount_per_item, 0)::DECIMAL(25,2) * quantity) AS given,
           given > 0 AND given * 10 >= sum(price_per_item::DECIMAL(25,2) * quantity) AS promoted
    FROM purchases GROUP BY 1, 2
), runs AS (
    SELECT product_id, min(week) AS start_week, count(*)::INTEGER AS weeks, sum(items)::BIGINT AS quantity,
           sum(paid)::DECIMAL(20,2) AS revenue, sum(given)::DECIMAL(20,2) AS discount_given
    FROM (SELECT *, week - 7 * (row_number() OVER (PARTITION BY product_id ORDER BY week))::INTEGER AS run
          FROM sold WHERE promoted)
    GROUP BY product_id, run
), compared AS (
    -- The extras in hundredths, times the number of baseline weeks.
    SELECT runs.*, count(week)::INTEGER AS baseline_weeks,
           (quantity::HUGEINT * baseline_weeks - weeks * sum(items)) * 100 AS q,
           ((revenue * baseline_weeks - weeks * sum(paid)) * 100)::HUGEINT AS r
    FROM runs LEFT JOIN sold
         ON sold.product_id = runs.product_id AND NOT promoted AND week BETWEEN start_week - 56 AND start_week - 7
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT * EXCLUDE (q, r),
       (sign(q) * ((2 * abs(q) + baseline_weeks) // (2 * baseline_weeks)) * 0.01)::DECIMAL(20,2) AS extra_quantity,
       (sign(r) * ((2 * abs(r) + baseline_weeks) // (2 * baseline_weeks)) * 0.01)::DECIMAL(20,2) AS extra_revenue
FROM compared
