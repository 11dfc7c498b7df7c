WITH cells AS (
    SELECT column_name, raw_value, pickup_date
    FROM loadable UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        vendor_id, payment_type, ratecode_id, pickup_location_id, dropoff_location_id
    ))
)
SELECT column_name, raw_value, count(*) AS trips_count, min(pickup_date) AS first_seen,
       max(pickup_date) AS last_seen
FROM cells
WHERE CASE WHEN column_name = 'vendor_id' THEN raw_value BETWEEN 1 AND 2
           WHEN column_name IN ('payment_type', 'ratecode_id') THEN raw_value BETWEEN 1 AND 6
           ELSE raw_value IN (SELECT location_id FROM zones) END IS NOT TRUE
GROUP BY ALL
