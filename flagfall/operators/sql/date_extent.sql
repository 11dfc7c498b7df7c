SELECT min(pickup_datetime)::DATE AS first_date, max(pickup_datetime)::DATE AS last_date
FROM trips_raw
