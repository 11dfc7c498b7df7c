WITH points AS (
    SELECT pickup_borough, ln(median(fare_per_mile)) AS x, ln(count(*)) AS y
    FROM trips
    WHERE trip_distance >= 0.1 AND trip_distance < 100 AND fare_amount > 0
    GROUP BY pickup_borough, hour_start
),
moments AS (
    SELECT pickup_borough, count(*) AS cells, avg(x) AS mean_x, avg(y) AS mean_y,
           var_pop(x) AS var_x, var_pop(y) AS var_y, covar_pop(x, y) AS covariance
    FROM points
    GROUP BY ALL
)
SELECT pickup_borough, cells,
       if(cells >= 3 AND var_x >= 1e-12 AND var_y >= 1e-12, covariance / var_x, NULL) AS elasticity,
       mean_y - elasticity * mean_x AS intercept, elasticity * covariance / var_y AS r_squared
FROM moments
