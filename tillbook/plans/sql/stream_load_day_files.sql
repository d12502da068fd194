SELECT file_id, position, request_date, ${purchase_values}, purchase_datetime::DATE AS purchase_date FROM (${accepted_landed})
