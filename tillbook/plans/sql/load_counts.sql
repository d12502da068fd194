WITH records AS (SELECT * FROM raw_purchases), checked AS (${checked_records}), counts AS (
    SELECT request_date, 'read' AS outcome, count(*) AS record_count FROM checked GROUP BY request_date
    UNION ALL SELECT request_date, 'accepted', count(*) FILTER (len(reject_reasons) = 0) FROM checked GROUP BY request_date
    UNION ALL SELECT request_date, 'rejected', count(*) FILTER (len(reject_reasons) > 0) FROM checked GROUP BY request_date
    UNION ALL SELECT *, count(*) FROM (SELECT request_date, unnest(reject_reasons) FROM checked) GROUP BY ALL
)
SELECT c.*, c.record_count / r.record_count AS share
FROM counts c JOIN counts r ON r.request_date = c.request_date AND r.outcome = 'read'
