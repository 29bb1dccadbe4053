-- airport_rate_share_daily: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records)
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, count(*) FILTER (WHERE RatecodeID = 2) AS jfk_trips, count(*) FILTER (WHERE RatecodeID = 3) AS newark_trips, (count(*) FILTER (WHERE RatecodeID = 2) + count(*) FILTER (WHERE RatecodeID = 3)) / count(*) AS airport_share FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
