SELECT pickup_zone, coalesce(zone, '') AS dropoff_zone, count(*) AS trips_count,
       round(fsum(total_amount), 2) AS total_revenue, median(secs / 60) AS median_minutes,
       median(revenue_per_hour) AS median_revenue_per_hour
FROM trips LEFT JOIN zones ON location_id = dropoff_location_id
WHERE secs >= 60
GROUP BY ALL
