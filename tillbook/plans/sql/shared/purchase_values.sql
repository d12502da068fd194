client_id, gender, product_id, quantity, price_per_item, discount_per_item, total_price, purchase_datetime
