SELECT pickup_zone, median(revenue_per_hour) AS median_revenue_per_hour, count(*) AS trips_count
FROM trips
WHERE secs >= 60
GROUP BY ALL
HAVING count(*) > 1000
ORDER BY round(median_revenue_per_hour, 6) DESC, pickup_zone
LIMIT 5
