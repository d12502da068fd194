SELECT * EXCLUDE (fetched_at) FROM (${file_records})
