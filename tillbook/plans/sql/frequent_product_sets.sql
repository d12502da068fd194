WITH RECURSIVE lines AS (${checkout_lines}), occurrences(checkout, products) AS (
    SELECT checkout, [product_id] FROM lines
    UNION ALL
    SELECT checkout, list_append(products, product_id) FROM occurrences JOIN lines USING (checkout)
    WHERE product_id > products[-1] QUALIFY count(*) OVER (PARTITION BY products, product_id) >= 10
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INTEGER AS set_size, count(*) AS checkouts,
       count(*) / (SELECT max(checkout) FROM lines) AS support
FROM occurrences WHERE len(products) > 1 GROUP BY products
