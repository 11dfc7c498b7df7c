WITH days AS (
    SELECT pickup_date, count(*) AS trips_count, round(fsum(total_amount), 2) AS total_revenue,
           row_number() OVER (ORDER BY pickup_date) AS day_no
    FROM fact
    GROUP BY pickup_date
)
SELECT pickup_date, CASE WHEN day_no <= 10 THEN 1 WHEN day_no <= 50 THEN 2 ELSE 3 END AS run_no,
       trips_count, total_revenue
FROM days
