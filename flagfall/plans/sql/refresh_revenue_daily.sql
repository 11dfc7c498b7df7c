WITH final_trips AS (
    SELECT * FROM trips_raw AS old
    ANTI JOIN trips_restated AS new ON old.pickup_datetime::DATE = new.pickup_datetime::DATE
    UNION ALL FROM trips_restated
    UNION ALL FROM trips_late
)
SELECT pickup_datetime::DATE AS trip_date, taxi_type, coalesce(zone, '') AS pickup_zone,
       count(*) AS trips_count,
       round(fsum(if(NOT isnan(total_amount), total_amount, 0)), 2) AS total_revenue,
       round(fsum(if(NOT isnan(fare_amount), fare_amount, 0)), 2) AS total_fare,
       round(fsum(if(NOT isnan(tip_amount), tip_amount, 0)), 2) AS total_tips
FROM final_trips LEFT JOIN zones ON location_id = coalesce(pickup_location_id, 0)
WHERE pickup_datetime >= TIMESTAMP '2024-01-01'
GROUP BY ALL
