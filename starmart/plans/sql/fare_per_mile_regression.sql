-- fare_per_mile_regression: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records)
SELECT RatecodeID, count(*) AS trips, regr_intercept(fare_amount, trip_distance) AS intercept, regr_slope(fare_amount, trip_distance) AS slope, CASE WHEN min(fare_amount) = max(fare_amount) THEN NULL ELSE regr_r2(fare_amount, trip_distance) END AS r2 FROM trips WHERE RatecodeID BETWEEN 1 AND 6 AND trip_distance > 0 AND trip_distance <= 100 AND fare_amount > 0 GROUP BY ALL HAVING min(trip_distance) < max(trip_distance)
