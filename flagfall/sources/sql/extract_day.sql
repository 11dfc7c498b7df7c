SELECT taxi_type, pickup_datetime, dropoff_datetime,
       if(NOT isnan(COLUMNS('distance|amount|extra|tax$|surcharge|fee')),
          COLUMNS('distance|amount|extra|tax$|surcharge|fee'), NULL) AS "\0",
       vendor_id, pickup_location_id, dropoff_location_id, passenger_count, payment_type,
       ratecode_id, if(isnan(trip_type), NULL, trip_type) AS trip_type
FROM trips_raw
WHERE pickup_datetime::DATE = DATE '2024-04-15'
