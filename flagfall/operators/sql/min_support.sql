SELECT pickup_location_id, count(*) AS trips_count FROM fact GROUP BY ALL HAVING count(*) > 1000
