SELECT * REPLACE (
    CASE vendor_id
        WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.' ELSE 'Unknown'
    END AS vendor_id
)
FROM trips_raw
