SELECT taxi_type, pickup_datetime, dropoff_datetime,
       if(NOT isnan(COLUMNS('distance|amount|extra|tax$|surcharge')),
          COLUMNS('distance|amount|extra|tax$|surcharge'), 0) AS "\0",
       airport_fee, vendor_id, pickup_location_id, dropoff_location_id, passenger_count,
       payment_type, ratecode_id, trip_type
FROM trips_raw
