-- The rows of the table `audited` that each check flags, per month.
WITH checked AS (
    SELECT month, unnest([
        ('null_id', 'error', id IS NULL),
        ('repeated_id', 'error', id IS NOT NULL AND holders > 1),
        ('null_client_id', 'error', client_id IS NULL),
        ('null_product_id', 'error', product_id IS NULL),
        ('null_quantity', 'error', quantity IS NULL),
        ('null_price_per_item', 'error', price_per_item IS NULL),
        ('null_total_price', 'error', total_price IS NULL),
        ('null_purchase_datetime', 'error', purchase_datetime IS NULL),
        ('gender_length', 'error', length(gender) > 1),
        ('quantity_not_positive', 'error', quantity <= 0),
        ('negative_price_per_item', 'error', price_per_item < 0),
        ('negative_discount_per_item', 'error', discount_per_item < 0),
        ('negative_total_price', 'error', total_price < 0),
        ('discount_above_price', 'error', discount_per_item > price_per_item),
        ('total_mismatch', 'error', total_price <> (price_per_item - discount_per_item)::DECIMAL(25,2) * quantity),
        ('unknown_gender', 'notice', coalesce(gender, '') NOT IN ('M', 'm', 'F', 'f')),
        ('unknown_discount', 'notice', discount_per_item IS NULL),
        ('unknown_load_time', 'notice', created_at IS NULL),
        ('loaded_before_purchase', 'notice', created_at < purchase_datetime),
        ('paid_above_list_price', 'notice', total_price > price_per_item::DECIMAL(25,2) * quantity),
        ('given_away', 'notice', total_price = 0)
    ]) AS verdict
    FROM (SELECT *, date_trunc('month', purchase_datetime)::DATE AS month, count(*) OVER (PARTITION BY id) AS holders
          FROM audited)
)
SELECT month, verdict[1] AS check_name, verdict[2] AS severity, count(*) AS checked_rows,
       count(*) FILTER (verdict[3]) AS flagged_rows
FROM checked GROUP BY ALL
