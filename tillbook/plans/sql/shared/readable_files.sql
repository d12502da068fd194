-- The files whose body is a JSON array of objects. Numbers are quoted so that they keep their spelling.
WITH valid AS (
    SELECT *, CASE WHEN json_valid(body) THEN regexp_replace(body, '(\w"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g') END AS text
    FROM day_files
)
SELECT file_id, request_date, fetched_at, json_extract(text, '$[*]') AS elements
FROM valid
WHERE json_type(text) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(text, '$[*]'))
