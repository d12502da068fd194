SELECT product_id, if(min(month) = max(month), 'single_month', 'ccz') AS reason, sum(total_price)::DECIMAL(20,2) AS revenue,
       max(day) AS last_sale_date, (DATE '2023-12-31' - max(day))::INTEGER AS idle_days, count(DISTINCT client_id) AS buyers,
       count(DISTINCT client_id) FILTER (R = 1 AND F = 1 AND M = 1) AS top_buyers
FROM (${purchases_of_2023}) JOIN (${rfm_scores}) USING (client_id) LEFT JOIN (${abc_xyz}) USING (product_id)
GROUP BY product_id
HAVING min(month) = max(month) OR any_value(abc_quantity || abc_total_price || xyz_category) = 'CCZ'
