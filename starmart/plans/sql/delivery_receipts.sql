-- Rows of each delivery, and how many of its distinct trips came with it for the first time.
WITH held AS (
  SELECT
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude,
    dropoff_latitude, payment_type, fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, improvement_surcharge, total_amount,
    source_file, received_at, count(*) AS copies
  FROM trip_records
  GROUP BY ALL
), numbered AS (
  SELECT source_file, received_at, copies, row_number() OVER (
    PARTITION BY
    VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude,
    dropoff_latitude, payment_type, fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, improvement_surcharge, total_amount
    ORDER BY received_at, source_file
  ) AS turn
  FROM held
)
SELECT
  source_file,
  received_at,
  CAST(sum(copies) AS BIGINT) AS rows,
  count(*) FILTER (turn = 1) AS new_trips,
  count(*) FILTER (turn > 1) AS known_trips,
  CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows
FROM numbered
GROUP BY source_file, received_at
