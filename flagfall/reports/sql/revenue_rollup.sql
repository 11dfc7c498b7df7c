WITH levels AS (
    SELECT 3 - bit_count(grouping(month, taxi_type, pickup_borough)) AS depth,
           month, taxi_type, pickup_borough, count(*) AS trips_count,
           round(fsum(total_amount), 2) AS total_revenue,
           round(fsum(fare_amount), 2) AS total_fare, round(fsum(tip_amount), 2) AS total_tips
    FROM trips
    GROUP BY ROLLUP (month, taxi_type, pickup_borough)
    HAVING count(*) > 0
)
SELECT ['all', 'month', 'fleet', 'borough'][child.depth + 1] AS grain, child.* EXCLUDE (depth),
       child.total_revenue / nullif(parent.total_revenue, 0) AS revenue_share
FROM levels AS child
LEFT JOIN levels AS parent
    ON parent.depth = child.depth - 1
   AND (parent.depth < 1 OR parent.month = child.month)
   AND (parent.depth < 2 OR parent.taxi_type IS NOT DISTINCT FROM child.taxi_type)
