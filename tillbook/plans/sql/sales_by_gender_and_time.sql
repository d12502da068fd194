WITH sales AS (
    SELECT *, if(gender IN ('M', 'm', 'F', 'f'), upper(gender), 'unknown') AS who,
           isodow(purchase_datetime)::VARCHAR AS day, strftime(purchase_datetime, '%H') AS hour
    FROM purchases
)
SELECT coalesce(who, 'all') AS gender_group, coalesce(day, 'all') AS weekday, coalesce(hour, 'all') AS hour_of_day,
       count(*) AS row_count, count(DISTINCT client_id) AS client_count, sum(total_price)::DECIMAL(20,2) AS revenue
FROM sales GROUP BY CUBE (who, day, hour) HAVING count(*) > 0
