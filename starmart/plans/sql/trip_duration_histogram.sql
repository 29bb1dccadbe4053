-- trip_duration_histogram: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records)
SELECT CAST(CASE WHEN (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) < 0 THEN -1 WHEN (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) >= 7200000000 THEN 24 ELSE floor((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 300000000) END AS INTEGER) AS bucket, count(*) AS trips FROM trips WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL GROUP BY ALL
