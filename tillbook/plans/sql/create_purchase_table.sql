SELECT day AS purchase_date, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       sum(quantity)::BIGINT AS quantity, sum(total_price)::DECIMAL(20,2) AS revenue,
       count(*) - count(gender) AS null_genders, count(*) - count(discount_per_item) AS null_discounts
FROM (${dated_purchases})
WHERE quantity > 0 AND least(price_per_item, discount_per_item, total_price) >= 0
  AND (length(gender) > 1 OR discount_per_item > price_per_item
       OR total_price <> (price_per_item - discount_per_item)::DECIMAL(25,2) * quantity) IS NOT TRUE
GROUP BY day
