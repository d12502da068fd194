WITH records AS (
    SELECT * REPLACE (coalesce(gender, '') AS gender, coalesce(discount_per_item, '0') AS discount_per_item),
           CASE WHEN r.gender IS NOT NULL THEN 'discount' WHEN r.discount_per_item IS NOT NULL THEN 'gender' ELSE 'both' END AS repair
    FROM raw_purchases r WHERE r.gender IS NULL OR r.discount_per_item IS NULL
), recovered AS (
    SELECT * REPLACE (if(repair = 'discount', gender, NULL) AS gender) FROM (${checked_records}) WHERE len(reject_reasons) = 0
)
SELECT request_date, fetched_at, ${purchase_values}, repair FROM recovered
