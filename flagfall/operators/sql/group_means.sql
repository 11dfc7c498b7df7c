SELECT ratecode, count(*) AS trips_count, favg(total_amount) AS avg_trip_amount,
       favg(trip_distance) AS avg_distance_miles
FROM fact
GROUP BY ALL
