-- What a merge inserts, apart from the ids, which are free to choose.
SELECT ${purchase_values} FROM (${accepted_latest_raw}) EXCEPT ALL SELECT ${purchase_values} FROM purchases
