SELECT DISTINCT pickup_location_id, dropoff_location_id, payment_type, pickup_hour, taxi_type,
                trip_month
FROM signed
