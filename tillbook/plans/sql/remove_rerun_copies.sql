SELECT *, count(*) OVER same AS copies FROM purchases
WINDOW same AS (PARTITION BY ${purchase_values})
QUALIFY id = min(id) OVER same
