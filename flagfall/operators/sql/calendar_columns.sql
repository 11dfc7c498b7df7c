SELECT * EXCLUDE (
    pickup_zone, pickup_borough, hour_start, secs, revenue_per_hour, speed_mph, fare_per_mile,
    tip_ratio
)
FROM trips
