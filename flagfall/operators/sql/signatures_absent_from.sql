SELECT pickup_location_id, dropoff_location_id, payment_type, pickup_hour
FROM signed
GROUP BY ALL
HAVING bool_or(taxi_type = 'yellow') AND NOT bool_or(taxi_type = 'green')
