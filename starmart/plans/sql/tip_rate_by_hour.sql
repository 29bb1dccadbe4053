-- tip_rate_by_hour: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records)
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pick_hour, count(*) AS trips, sum(tip_amount) / sum(fare_amount) AS tip_rate FROM trips WHERE payment_type = 1 AND fare_amount > 0 AND tpep_pickup_datetime IS NOT NULL AND tip_amount IS NOT NULL GROUP BY ALL
