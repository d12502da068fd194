SELECT scale, product_id, period_start, sum(quantity)::BIGINT AS quantity,
       sum(discount_per_item)::DECIMAL(20,2) AS discount, sum(total_price)::DECIMAL(20,2) AS revenue
FROM (${purchases_at_scales}) GROUP BY ALL
