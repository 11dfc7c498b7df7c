SELECT pickup_hour, pickup_zone, median(revenue_per_hour) AS median_revenue_per_hour,
       count(*) AS trips_count
FROM trips
WHERE secs >= 60
GROUP BY ALL
ORDER BY round(median_revenue_per_hour, 6) DESC, pickup_hour, pickup_zone
LIMIT 50
