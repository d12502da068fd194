SELECT * FROM (${dated_purchases}) WHERE day BETWEEN '2023-01-01' AND '2023-12-31'
