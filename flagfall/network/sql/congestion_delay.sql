WITH baselines AS (
    SELECT pickup_location_id, dropoff_location_id, median(secs) AS baseline
    FROM trips
    WHERE secs >= 60 AND pickup_hour <= 5 AND 0 NOT IN (pickup_location_id, dropoff_location_id)
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT pickup_borough, pickup_hour, count(*) AS trips_count,
       median(secs / baseline) AS median_time_ratio, median(secs - baseline) AS median_delay_seconds
FROM trips JOIN baselines USING (pickup_location_id, dropoff_location_id)
WHERE secs >= 60
GROUP BY ALL
