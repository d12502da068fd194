SELECT request_date, fetched_at, ${purchase_values} FROM (${accepted_latest_raw})
