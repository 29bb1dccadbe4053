-- hourly_trip_profile: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records)
SELECT CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pick_weekday, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pick_hour, count(*) AS trips, avg(total_amount) AS avg_total, avg((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0) AS avg_minutes FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
