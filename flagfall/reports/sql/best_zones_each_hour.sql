WITH rates AS (
    SELECT day_type, pickup_hour, pickup_zone, median(revenue_per_hour) AS rate, count(*) AS n
    FROM trips
    WHERE secs >= 60
    GROUP BY ALL
)
SELECT day_type, pickup_hour,
       row_number() OVER (
           PARTITION BY day_type, pickup_hour ORDER BY round(rate, 6) DESC, pickup_zone
       )::INT AS zone_rank,
       pickup_zone, rate AS median_revenue_per_hour, n AS trips_count
FROM rates
WHERE n >= 10
QUALIFY zone_rank <= 3
