-- distance_band_summary: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records)
SELECT CASE WHEN trip_distance IS NULL OR trip_distance < 0 THEN 'invalid' WHEN trip_distance < 1 THEN '0-1' WHEN trip_distance < 2 THEN '1-2' WHEN trip_distance < 5 THEN '2-5' WHEN trip_distance < 10 THEN '5-10' WHEN trip_distance < 20 THEN '10-20' ELSE '20+' END AS band, count(*) AS trips, avg(fare_amount) AS avg_fare FROM trips GROUP BY ALL
