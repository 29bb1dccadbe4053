-- location_grid_summary: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records)
SELECT CAST(floor(pickup_latitude * 100) AS INTEGER) AS cell_lat, CAST(floor(pickup_longitude * 100) AS INTEGER) AS cell_lon, count(*) AS trips, avg(fare_amount) AS avg_fare FROM trips WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL GROUP BY ALL
