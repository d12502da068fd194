WITH sales AS (SELECT * REPLACE (year(day) AS grp) FROM (${dated_purchases})), scores AS (${client_scores})
SELECT coalesce(a.segment, 'none') AS from_segment, coalesce(b.segment, 'none') AS to_segment, count(*) AS client_count,
       coalesce(sum(a.monetary), 0)::DECIMAL(20,2) AS from_revenue, coalesce(sum(b.monetary), 0)::DECIMAL(20,2) AS to_revenue
FROM (SELECT * FROM scores WHERE grp = 2022) a FULL JOIN (SELECT * FROM scores WHERE grp = 2023) b USING (client_id)
GROUP BY ALL
