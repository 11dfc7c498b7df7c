WITH trail AS (
    SELECT max(pickup_date) - max(pickup_date) FILTER (pickup_date <= DATE '2024-07-22') AS days
    FROM loadable
)
SELECT 'source_target_lag_days' AS check_name, 1::BIGINT AS total_rows, days AS failed_rows,
       days::DOUBLE AS fail_ratio,
       CASE WHEN days > 7 THEN 'FAIL' WHEN days > 1 THEN 'WARNING' ELSE 'OK' END AS status
FROM trail
WHERE days IS NOT NULL
