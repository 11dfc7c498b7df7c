WITH RECURSIVE
zones AS NOT MATERIALIZED (
    SELECT locationid AS location_id,
           coalesce(nullif(borough, 'N/A'), '') AS borough,
           coalesce(nullif(zone_name, 'N/A'), '') AS zone,
           coalesce(nullif(service_zone, 'N/A'), '') AS service_zone
    FROM zone_lookup
),
-- The raw rows that a load takes.
loadable AS NOT MATERIALIZED (
    SELECT *, pickup_datetime::DATE AS pickup_date
    FROM trips_raw
    WHERE pickup_datetime >= TIMESTAMP '2024-01-01'
),
cleaned AS NOT MATERIALIZED (
    SELECT taxi_type, pickup_datetime, dropoff_datetime,
           if(NOT isnan(COLUMNS('distance|amount|extra|tax$|surcharge')),
              COLUMNS('distance|amount|extra|tax$|surcharge'), 0) AS "\0",
           airport_fee,
           coalesce(MAP {1: 'Creative Mobile Technologies', 2: 'VeriFone Inc.'}[vendor_id],
                    'Unknown') AS vendor_id,
           coalesce(pickup_location_id, 0) AS pickup_location_id,
           coalesce(dropoff_location_id, 0) AS dropoff_location_id,
           coalesce(passenger_count, 0) AS passenger_count,
           coalesce(MAP {1: 'Credit card', 2: 'Cash', 3: 'No charge', 4: 'Dispute',
                         6: 'Voided trip'}[payment_type], 'Unknown') AS payment_type,
           coalesce(MAP {1: 'Standard rate', 2: 'JFK', 3: 'Newark', 4: 'Nassau or Westchester',
                         5: 'Negotiated fare', 6: 'Group ride'}[ratecode_id],
                    'Unknown') AS ratecode,
           printf('%.1f', if(isnan(trip_type), NULL, trip_type)) AS trip_type,
           pickup_datetime::DATE AS pickup_date
    FROM trips_raw
),
fact AS NOT MATERIALIZED (
    SELECT * FROM cleaned WHERE pickup_date >= DATE '2024-01-01'
),
-- The fact rows with everything that the reports derive from them.
trips AS NOT MATERIALIZED (
    SELECT fact.*,
           coalesce(zones.zone, '') AS pickup_zone,
           coalesce(zones.borough, '') AS pickup_borough,
           pickup_date AS trip_date,
           hour(pickup_datetime)::INT AS pickup_hour,
           isodow(pickup_date)::INT AS day_of_week,
           if(day_of_week > 5, 'weekend', 'weekday') AS day_type,
           pickup_date - day_of_week % 7 AS week,
           date_trunc('month', pickup_date)::DATE AS month,
           strftime(pickup_date, '%Y%m')::INT AS trip_month,
           date_trunc('hour', pickup_datetime) AS hour_start,
           (floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime)))::BIGINT AS secs,
           total_amount / nullif(secs / 3600, 0) AS revenue_per_hour,
           trip_distance / nullif(secs / 3600, 0) AS speed_mph,
           fare_amount / nullif(trip_distance, 0) AS fare_per_mile,
           tip_amount / nullif(fare_amount, 0) AS tip_ratio
    FROM fact LEFT JOIN zones ON zones.location_id = fact.pickup_location_id
),
rules (check_name) AS (
    SELECT unnest(['invalid_duration', 'negative_amounts', 'negative_distance',
                   'missing_pickup_zone', 'missing_dropoff_zone', 'extreme_distance',
                   'extreme_amount'])
),
-- One row per trip and quality rule.
verdicts AS NOT MATERIALIZED (
    SELECT *,
           CASE check_name
               WHEN 'invalid_duration' THEN dropoff_datetime <= pickup_datetime
               WHEN 'negative_amounts' THEN least(total_amount, fare_amount) < 0
               WHEN 'negative_distance' THEN trip_distance < 0
               WHEN 'missing_pickup_zone' THEN pickup_location_id = 0
               WHEN 'missing_dropoff_zone' THEN dropoff_location_id = 0
               WHEN 'extreme_distance' THEN trip_distance > 100
               WHEN 'extreme_amount' THEN total_amount > 500
           END IS TRUE AS broken
    FROM (SELECT *, unnest((SELECT list(check_name) FROM rules)) AS check_name FROM fact)
),
-- Each rule graded over all trips.
grades AS NOT MATERIALIZED (
    SELECT check_name, count(broken) AS total_rows, count(*) FILTER (broken) AS failed_rows,
           failed_rows / greatest(total_rows, 1) AS fail_ratio,
           CASE WHEN fail_ratio > 0.01 THEN 'FAIL' WHEN failed_rows > 0 THEN 'WARNING' ELSE 'OK' END
               AS status
    FROM rules LEFT JOIN verdicts USING (check_name)
    GROUP BY check_name
),
signed AS NOT MATERIALIZED (
    SELECT *
    FROM trips
    WHERE payment_type IN ('Credit card', 'No charge', 'Dispute', 'Voided trip')
),
-- Each signature's trips in the three cohorts that migration is measured on.
patterns AS NOT MATERIALIZED (
    SELECT pickup_location_id, dropoff_location_id, payment_type, pickup_hour, pickup_borough,
           count(*) FILTER (taxi_type = 'yellow' AND trip_month = 202401) AS yellow_january,
           count(*) FILTER (taxi_type = 'green' AND trip_month = 202407) AS green_july,
           count(*) FILTER (taxi_type = 'yellow' AND trip_month = 202407) AS yellow_july,
           fsum(total_amount) FILTER (taxi_type = 'yellow' AND trip_month = 202401) AS revenue
    FROM signed
    GROUP BY ALL
)
