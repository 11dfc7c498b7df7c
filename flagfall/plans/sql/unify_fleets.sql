WITH fleets AS (
    SELECT 'yellow' AS taxi_type, * FROM yellow_tripdata
    UNION ALL BY NAME
    SELECT 'green' AS taxi_type, * FROM green_tripdata
)
SELECT taxi_type,
       coalesce(tpep_pickup_datetime, lpep_pickup_datetime) AS pickup_datetime,
       coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime) AS dropoff_datetime,
       trip_distance, fare_amount, tip_amount, total_amount, extra, mta_tax, tolls_amount,
       improvement_surcharge, congestion_surcharge, airport_fee, vendorid::BIGINT AS vendor_id,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, passenger_count,
       payment_type, ratecodeid AS ratecode_id, trip_type::DOUBLE AS trip_type
FROM fleets
