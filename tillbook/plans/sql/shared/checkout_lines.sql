SELECT DISTINCT dense_rank() OVER (ORDER BY client_id, purchase_datetime) AS checkout, product_id FROM purchases
