SELECT month,
       coalesce([step FOR step IN range(0, 101, 10) IF price_per_item > 0 AND discount_per_item * 100 <= price_per_item * step][1], -1)::INTEGER AS band,
       count(*) AS row_count, sum(quantity)::BIGINT AS quantity, sum(price_per_item * quantity::BIGINT)::DECIMAL(20,2) AS list_value,
       sum(total_price)::DECIMAL(20,2) AS revenue, sum(coalesce(discount_per_item, 0) * quantity::BIGINT)::DECIMAL(20,2) AS discount_given
FROM (${dated_purchases}) GROUP BY month, band
