-- The table `records` with typed values, the record as sent in `raw`, and its `reject_reasons`.
WITH patterns AS (
    SELECT r AS raw, r.*,
           '[\s\v]*[+-]?[0-9]+[\s\v]*' AS whole,
           '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\s\v]*' AS number
    FROM records r
), typed AS (
    SELECT * REPLACE (
        if(regexp_full_match(client_id, whole), TRY_CAST(client_id AS INTEGER), NULL)::BIGINT AS client_id,
        if(regexp_full_match(gender, '(?s).? *'), left(gender, 1), NULL) AS gender,
        if(regexp_full_match(product_id, whole), TRY_CAST(product_id AS INTEGER), NULL)::BIGINT AS product_id,
        if(regexp_full_match(quantity, whole), TRY_CAST(quantity AS INTEGER), NULL) AS quantity,
        if(regexp_full_match(price_per_item, number), TRY_CAST(price_per_item AS DECIMAL(10,2)), NULL) AS price_per_item,
        if(regexp_full_match(discount_per_item, number), TRY_CAST(discount_per_item AS DECIMAL(10,2)), NULL) AS discount_per_item,
        if(regexp_full_match(total_price, number), TRY_CAST(total_price AS DECIMAL(10,2)), NULL) AS total_price,
        if(regexp_full_match(purchase_datetime, '\d{4}-\d{2}-\d{2}') AND purchase_datetime >= '0001'
               AND regexp_full_match(purchase_time_as_seconds_from_midnight, number),
           TRY_CAST(purchase_datetime AS DATE) + to_microseconds(
               (TRY_CAST(purchase_time_as_seconds_from_midnight AS DECIMAL(15,6))::DECIMAL(30,6) * 1000000)::BIGINT),
           NULL) AS purchase_datetime)
    FROM patterns
)
SELECT *, list_sort(list_distinct([
    if(client_id IS NULL, 'null_client_id', NULL),
    if(gender IS NULL, 'gender_length', NULL),
    if(product_id IS NULL, 'null_product_id', NULL),
    if(quantity IS NULL, 'null_quantity', NULL),
    if(price_per_item IS NULL, 'null_price_per_item', NULL),
    if(discount_per_item IS NULL, 'null_discount_per_item', NULL),
    if(total_price IS NULL, 'null_total_price', NULL),
    if(purchase_datetime IS NULL, 'null_purchase_datetime', NULL),
    if(quantity <= 0, 'quantity_not_positive', NULL),
    if(price_per_item < 0, 'negative_price_per_item', NULL),
    if(discount_per_item < 0, 'negative_discount_per_item', NULL),
    if(total_price < 0, 'negative_total_price', NULL),
    if(discount_per_item > price_per_item, 'discount_above_price', NULL),
    if(total_price <> (price_per_item - discount_per_item)::DECIMAL(25,2) * quantity, 'total_mismatch', NULL)
])) AS reject_reasons
FROM typed
