SELECT pickup_location_id, dropoff_location_id, count(*) AS trips_count,
       round(fsum(total_amount), 2) AS total_revenue
FROM fact
GROUP BY ALL
