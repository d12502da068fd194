SELECT date_trunc('hour', purchase_datetime) AS hour_start, count(*) AS row_count, sum(quantity)::BIGINT AS quantity,
       sum(total_price)::DECIMAL(20,2) AS revenue, sum(discount_per_item * quantity::BIGINT)::DECIMAL(20,2) AS discount_given
FROM (${accepted_raw}) WHERE fetched_at::DATE - purchase_datetime::DATE <= 7 GROUP BY ALL
