SELECT DISTINCT ${purchase_values} FROM (${accepted_raw})
