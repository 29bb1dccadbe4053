-- hot_pickup_point_profile: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records)
, hot AS (SELECT pickup_latitude, pickup_longitude, count(*) AS n FROM trips WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL AND NOT (pickup_latitude = 0 AND pickup_longitude = 0) GROUP BY ALL ORDER BY n DESC, pickup_latitude, pickup_longitude LIMIT 1)
SELECT t.pickup_latitude, t.pickup_longitude, t.RatecodeID, count(*) AS trips, max(hot.n) / (SELECT count(*) FROM trips) AS point_share FROM trips t JOIN hot ON t.pickup_latitude = hot.pickup_latitude AND t.pickup_longitude = hot.pickup_longitude GROUP BY ALL
