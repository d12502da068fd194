SELECT selection_id, TRY_CAST(start_date AS DATE) AS first_day, TRY_CAST(end_date AS DATE) AS last_day,
       lower(scale_xyz) AS scale
FROM report_selections
WHERE regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') AND regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}')
  AND start_date >= '0001' AND first_day <= last_day
