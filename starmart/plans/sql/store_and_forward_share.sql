-- store_and_forward_share: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records)
SELECT VendorID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, count(*) FILTER (WHERE upper(trim(store_and_fwd_flag)) = 'Y') AS held_trips, count(*) FILTER (WHERE upper(trim(store_and_fwd_flag)) = 'Y') / count(*) AS held_share FROM trips GROUP BY ALL
