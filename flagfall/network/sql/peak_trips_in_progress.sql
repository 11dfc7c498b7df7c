WITH moving AS (SELECT * FROM fact WHERE dropoff_datetime > pickup_datetime),
ends AS (
    SELECT taxi_type, pickup_datetime AS moment, 1 AS step FROM moving
    UNION ALL
    SELECT taxi_type, dropoff_datetime, -1 FROM moving
),
levels AS (
    SELECT *, (sum(step) OVER (PARTITION BY taxi_type ORDER BY moment))::BIGINT AS under_way
    FROM ends
)
SELECT moment::DATE AS pickup_date, taxi_type, count(*) AS trips_count,
       max(under_way) AS peak_trips, first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels
WHERE step = 1
GROUP BY ALL
