WITH audited AS (SELECT * FROM unchecked_purchases) SELECT * FROM (${table_audit})
