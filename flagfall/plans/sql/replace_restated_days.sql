WITH delivery AS (
    SELECT *, pickup_datetime::DATE AS pickup_date
    FROM trips_restated
    WHERE pickup_datetime >= TIMESTAMP '2024-01-01'
),
stored AS (
    SELECT *, true AS replaced FROM delivery
    UNION ALL
    SELECT *, false FROM loadable ANTI JOIN delivery USING (pickup_date)
)
SELECT pickup_date, replaced,
       (SELECT count(*) FROM loadable WHERE pickup_date = stored.pickup_date) AS rows_before,
       count(*) AS rows_after,
       count(*) FILTER (coalesce(pickup_location_id, 0) = 0) AS missing_pickup_zones,
       round(fsum(if(NOT isnan(total_amount), total_amount, 0)), 2) AS total_revenue
FROM stored
GROUP BY pickup_date, replaced
