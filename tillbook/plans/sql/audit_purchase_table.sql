WITH audited AS (SELECT * FROM purchases) SELECT * FROM (${table_audit})
