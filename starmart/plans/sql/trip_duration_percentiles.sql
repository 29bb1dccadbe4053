-- trip_duration_percentiles: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records)
SELECT rate_code_name, count(*) AS trips, CAST(quantile_disc(secs, 0.5) AS BIGINT) AS p50_seconds, CAST(quantile_disc(secs, 0.9) AS BIGINT) AS p90_seconds FROM (SELECT CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' ELSE 'Unknown' END AS rate_code_name, CAST(floor((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1000000) AS BIGINT) AS secs FROM trips WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND tpep_dropoff_datetime >= tpep_pickup_datetime) GROUP BY ALL
