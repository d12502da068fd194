-- RFM figures and scores of the table `sales`, for each `grp`.
WITH figures AS (
    SELECT grp, client_id, min(day) AS first_order_date, max(day) AS last_order_date,
           count(DISTINCT day) AS frequency, sum(total_price)::DECIMAL(20,2) AS monetary
    FROM sales GROUP BY ALL
), scored AS (
    SELECT *, (ntile(3) OVER (PARTITION BY grp ORDER BY last_order_date DESC, client_id))::INTEGER AS R,
              (ntile(3) OVER (PARTITION BY grp ORDER BY frequency DESC, client_id))::INTEGER AS F,
              (ntile(3) OVER (PARTITION BY grp ORDER BY monetary DESC, client_id))::INTEGER AS M
    FROM figures
)
SELECT *, concat(R, F, M) AS segment FROM scored
