WITH kept AS (
    SELECT taxi_type, pickup_location_id, dropoff_location_id,
           floor(epoch(pickup_datetime)) AS picked_up, floor(epoch(dropoff_datetime)) AS dropped_off
    FROM trips
    WHERE taxi_type IN ('yellow', 'green') AND secs >= 60
),
waits AS (
    SELECT ended.taxi_type, ended.dropoff_location_id AS location_id,
           begun.picked_up - ended.dropped_off AS gap, if(gap <= 3600, gap, NULL) AS wait
    FROM kept AS ended
    ASOF LEFT JOIN kept AS begun
        ON begun.taxi_type = ended.taxi_type
       AND begun.pickup_location_id = ended.dropoff_location_id
       AND begun.picked_up >= ended.dropped_off
)
SELECT taxi_type, location_id, count(*) AS dropoffs, count(wait) AS matched_dropoffs,
       avg(wait) AS avg_wait_seconds, median(wait) AS median_wait_seconds
FROM waits
WHERE location_id != 0
GROUP BY ALL
