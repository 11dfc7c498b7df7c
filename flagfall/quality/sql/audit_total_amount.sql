WITH bills AS (
    SELECT date_trunc('month', pickup_date)::DATE AS month, taxi_type, vendor_id,
           if(NOT isnan(COLUMNS('amount|extra|tax$|surcharge|fee')),
              COLUMNS('amount|extra|tax$|surcharge|fee'), 0) AS "\0"
    FROM loadable
),
gaps AS (
    SELECT *,
           round(100 * (total_amount - (
               fare_amount + tip_amount + extra + mta_tax + tolls_amount + improvement_surcharge
               + congestion_surcharge + airport_fee
           )))::BIGINT AS gap
    FROM bills
)
SELECT month, taxi_type, vendor_id, count(*) AS trips_count,
       count(*) FILTER (gap > 0) AS over_trips, count(*) FILTER (gap < 0) AS under_trips,
       sum(gap)::BIGINT AS net_gap_cents, max(abs(gap)) AS max_gap_cents
FROM gaps
GROUP BY ALL
