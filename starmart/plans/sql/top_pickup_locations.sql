-- top_pickup_locations: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_latitude, pickup_longitude) AS INTEGER) AS rank, pickup_latitude, pickup_longitude, trips FROM (SELECT pickup_latitude, pickup_longitude, count(*) AS trips FROM trips WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL AND NOT (pickup_latitude = 0 AND pickup_longitude = 0) GROUP BY ALL) QUALIFY rank <= 20
