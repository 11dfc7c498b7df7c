SELECT * EXCLUDE (ratecode_id, trip_type),
       CASE ratecode_id
           WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
           WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare'
           WHEN 6 THEN 'Group ride' ELSE 'Unknown'
       END AS ratecode,
       trip_type
FROM trips_raw
