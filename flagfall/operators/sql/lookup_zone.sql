SELECT fact.*, coalesce(zone, '') AS pickup_zone, coalesce(borough, '') AS pickup_borough
FROM fact LEFT JOIN zones ON location_id = pickup_location_id
