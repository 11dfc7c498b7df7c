SELECT pickup_location_id, dropoff_location_id, payment_type, pickup_hour,
       yellow_january AS yellow_january_trips, green_july AS green_july_trips,
       round(revenue, 2) AS yellow_january_revenue
FROM patterns
WHERE yellow_january > 0 AND green_july > 0 AND yellow_july = 0
