SELECT pickup_zone,
       count(*) FILTER (taxi_type = 'yellow' AND trip_month = 202401) AS yellow_january,
       count(*) FILTER (taxi_type = 'green' AND trip_month = 202401) AS green_january,
       count(*) FILTER (taxi_type = 'yellow' AND trip_month = 202407) AS yellow_july,
       count(*) FILTER (taxi_type = 'green' AND trip_month = 202407) AS green_july,
       green_january / nullif(yellow_january + green_january, 0) AS green_share_january,
       green_july / nullif(yellow_july + green_july, 0) AS green_share_july,
       green_share_july - green_share_january AS share_change
FROM trips
WHERE taxi_type IN ('yellow', 'green') AND trip_month IN (202401, 202407)
GROUP BY pickup_zone
