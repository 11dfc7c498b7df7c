SELECT DATE '2024-07-22' AS window_start,
       least(DATE '2024-07-29', (SELECT max(pickup_date) FROM fact)) AS window_end,
       taxi_type, count(*) AS trips_count, round(fsum(total_amount), 2) AS total_revenue,
       favg(total_amount) AS avg_trip_amount
FROM fact
WHERE pickup_date BETWEEN DATE '2024-07-22' AND DATE '2024-07-29'
GROUP BY taxi_type
