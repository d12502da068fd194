WITH texts AS (
    SELECT date_trunc('month', request_date)::DATE AS month, field, text
    FROM raw_purchases UNPIVOT INCLUDE NULLS (text FOR field IN (${purchase_values}, purchase_time_as_seconds_from_midnight))
), counted AS (
    SELECT *, count(text) OVER (PARTITION BY month, field, text) AS occurrences FROM texts
)
SELECT month, field, count(*) AS record_count, count(*) - count(text) AS null_count,
       count(*) FILTER (regexp_full_match(text, ' *')) AS blank_count, count(DISTINCT text) AS distinct_count,
       max(length(text))::INTEGER AS max_length, first(text ORDER BY occurrences DESC, text) AS top_value,
       max(occurrences) AS top_count
FROM counted GROUP BY month, field
