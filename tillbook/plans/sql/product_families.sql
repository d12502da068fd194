WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS a, unnest([product_b, product_a]) AS b
    FROM (${product_pair_affinity}) WHERE together * 20 >= checkouts_a AND together * 20 >= checkouts_b
), reached(product_id, other) AS (
    SELECT DISTINCT product_id, product_id FROM purchases
    UNION SELECT product_id, b FROM reached JOIN links ON a = other
)
SELECT product_id, min(other) AS family_id, count(*) AS family_size, sum(revenue)::DECIMAL(20,2) AS family_revenue
FROM reached JOIN (SELECT product_id AS other, sum(total_price) AS revenue FROM purchases GROUP BY ALL) USING (other)
GROUP BY product_id
