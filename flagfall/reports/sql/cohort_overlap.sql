WITH members AS (
    SELECT DISTINCT taxi_type AS fleet, trip_month AS period,
           (pickup_location_id, dropoff_location_id, payment_type, pickup_hour)::TEXT AS signature
    FROM signed
    WHERE taxi_type IN ('yellow', 'green')
),
cohorts AS (SELECT fleet, period, list(signature) AS signatures FROM members GROUP BY ALL)
SELECT early.fleet AS from_fleet, early.period AS from_month,
       late.fleet AS to_fleet, late.period AS to_month,
       len(early.signatures) AS from_signatures, len(late.signatures) AS to_signatures,
       len(list_intersect(early.signatures, late.signatures)) AS shared_signatures,
       shared_signatures - len(list_intersect(
           list_intersect(early.signatures, late.signatures), coalesce(own.signatures, [])
       )) AS switched_signatures
FROM cohorts AS early
JOIN cohorts AS late ON early.period < late.period
LEFT JOIN cohorts AS own ON own.fleet = early.fleet AND own.period = late.period
