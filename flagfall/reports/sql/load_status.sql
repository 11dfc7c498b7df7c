WITH states AS (
    SELECT cutoff,
           (SELECT min(pickup_date) FROM loadable WHERE pickup_date <= cutoff) AS first_loaded,
           (SELECT max(pickup_date) FROM loadable WHERE pickup_date <= cutoff) AS high_water_mark,
           (SELECT min(pickup_date) FROM loadable WHERE pickup_date > cutoff) AS next_day,
           (SELECT count(DISTINCT pickup_date) FROM loadable WHERE pickup_date > cutoff)
               AS pending_days,
           (SELECT count(*) FROM loadable WHERE pickup_date > cutoff) AS pending_rows
    FROM unnest([
        '2023-12-31', '2024-02-15', '2024-07-24', '2024-07-25', '2024-07-30', '2024-07-31',
        '2024-12-31'
    ]::DATE[]) AS cutoffs (cutoff)
),
lags AS (
    SELECT *, ((SELECT max(pickup_date) FROM loadable) - high_water_mark)::INT AS lag_days
    FROM states
)
SELECT *,
       CASE WHEN lag_days > 7 THEN 'FAIL' WHEN lag_days > 1 THEN 'WARNING'
            WHEN lag_days <= 1 THEN 'OK' END AS lag_status
FROM lags
