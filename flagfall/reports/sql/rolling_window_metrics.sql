WITH spans AS (
    SELECT pickup_date AS window_start,
           least(pickup_date + 7, max(pickup_date) OVER ()) AS window_end
    FROM fact
    GROUP BY pickup_date
)
SELECT window_start, window_end, taxi_type, count(*) AS trips_count,
       round(fsum(total_amount), 2) AS total_revenue, favg(total_amount) AS avg_trip_amount
FROM spans JOIN fact ON pickup_date BETWEEN window_start AND window_end
GROUP BY ALL
