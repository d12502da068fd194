SELECT *, date_trunc(scale, day)::DATE AS period_start
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS scale FROM (${dated_purchases}))
