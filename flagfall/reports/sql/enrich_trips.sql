SELECT taxi_type, pickup_datetime, pickup_zone, pickup_borough, trip_date, pickup_hour,
       day_of_week, day_type, week, month, trip_month, secs AS duration_seconds, revenue_per_hour,
       speed_mph, fare_per_mile, tip_ratio
FROM trips
