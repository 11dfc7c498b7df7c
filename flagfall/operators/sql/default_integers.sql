SELECT * REPLACE (
    coalesce(pickup_location_id, 0) AS pickup_location_id,
    coalesce(dropoff_location_id, 0) AS dropoff_location_id,
    coalesce(passenger_count, 0) AS passenger_count
)
FROM trips_raw
