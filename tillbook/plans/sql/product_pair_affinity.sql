WITH lines AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS checkouts FROM (${checkout_lines})), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
           a.checkouts AS checkouts_a, b.checkouts AS checkouts_b
    FROM lines a JOIN lines b ON a.checkout = b.checkout AND a.product_id < b.product_id GROUP BY ALL
)
SELECT *, together / checkouts_a AS confidence_ab, together / checkouts_b AS confidence_ba,
       together * (SELECT max(checkout) FROM lines) / (checkouts_a * checkouts_b) AS lift
FROM pairs WHERE together >= 3
