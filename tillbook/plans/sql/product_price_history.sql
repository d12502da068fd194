WITH days AS (
    SELECT product_id, day, last(price_per_item ORDER BY purchase_datetime, id) AS price FROM (${dated_purchases}) GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day) - row_number() OVER (PARTITION BY product_id, price ORDER BY day) AS run
    FROM days
)
SELECT product_id, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY product_id ORDER BY min(day)) AS valid_to,
       price AS price_per_item, count(*) AS selling_days
FROM runs GROUP BY product_id, price, run
