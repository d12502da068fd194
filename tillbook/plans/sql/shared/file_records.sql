SELECT file_id, request_date, fetched_at, position,
       element ->> 'client_id' AS client_id,
       element ->> 'gender' AS gender,
       element ->> 'product_id' AS product_id,
       element ->> 'quantity' AS quantity,
       element ->> 'price_per_item' AS price_per_item,
       element ->> 'discount_per_item' AS discount_per_item,
       element ->> 'total_price' AS total_price,
       element ->> 'purchase_datetime' AS purchase_datetime,
       element ->> 'purchase_time_as_seconds_from_midnight' AS purchase_time_as_seconds_from_midnight
FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1)::INTEGER AS position FROM (${readable_files}))
