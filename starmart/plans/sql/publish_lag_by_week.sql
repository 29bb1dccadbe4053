-- publish_lag_by_week: reference statement over the input tables (DuckDB).
WITH published AS (SELECT source_file, min(logged_at) AS moment FROM load_log JOIN landed_files USING (file_id) WHERE stage = 'publish' AND status = 'succeeded' GROUP BY source_file),
trips AS (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, min(moment) AS moment FROM trip_records LEFT JOIN published USING (source_file) WHERE tpep_dropoff_datetime IS NOT NULL GROUP BY ALL)
SELECT CAST(date_trunc('week', tpep_pickup_datetime) AS DATE) AS week_start, count(*) AS trips, count(*) - count(moment) AS unpublished,
  median(date_diff('microsecond', tpep_dropoff_datetime, moment) / 3.6e9) AS median_lag_hours
FROM trips GROUP BY 1
