SELECT pickup_hour, median(revenue_per_hour) AS median_revenue_per_hour, count(*) AS trips_count
FROM trips
WHERE secs >= 60
GROUP BY ALL
ORDER BY ALL
