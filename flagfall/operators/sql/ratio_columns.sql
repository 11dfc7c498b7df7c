SELECT *,
       (floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime)))::BIGINT AS duration_seconds,
       duration_seconds / 60 AS duration_minutes,
       duration_seconds / 3600 AS duration_hours,
       total_amount / nullif(duration_hours, 0) AS revenue_per_hour,
       trip_distance / nullif(duration_hours, 0) AS speed_mph,
       fare_amount / nullif(trip_distance, 0) AS fare_per_mile,
       tip_amount / nullif(fare_amount, 0) AS tip_ratio
FROM fact
