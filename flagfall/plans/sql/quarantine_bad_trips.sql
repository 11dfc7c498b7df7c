WITH screened AS (
    SELECT total_amount,
           concat_ws(',',
               CASE WHEN dropoff_datetime <= pickup_datetime THEN 'invalid_duration' END,
               CASE WHEN least(total_amount, fare_amount) < 0 THEN 'negative_amounts' END,
               CASE WHEN trip_distance < 0 THEN 'negative_distance' END,
               CASE WHEN pickup_location_id = 0 THEN 'missing_pickup_zone' END,
               CASE WHEN dropoff_location_id = 0 THEN 'missing_dropoff_zone' END,
               CASE WHEN trip_distance > 100 THEN 'extreme_distance' END,
               CASE WHEN total_amount > 500 THEN 'extreme_amount' END
           ) AS broken_rules
    FROM fact
)
SELECT broken_rules, if(broken_rules = '', 'sound', 'quarantine') AS destination,
       count(*) AS trips_count, round(fsum(total_amount), 2) AS total_revenue
FROM screened
GROUP BY ALL
