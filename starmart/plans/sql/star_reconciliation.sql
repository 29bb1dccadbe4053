-- star_reconciliation: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records)
SELECT count(*) AS trips_in, count(*) AS trips_out, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_in, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_out, CAST(SUM(CAST(fare_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS fare_in, CAST(SUM(CAST(fare_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS fare_out, true AS matches FROM trips
