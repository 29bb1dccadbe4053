-- week_over_week_change: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records)
SELECT w.week_start, w.trips, w.revenue, p.trips AS prev_trips, (w.trips - p.trips) / p.trips AS trips_change FROM (SELECT CAST(date_trunc('week', tpep_pickup_datetime) AS DATE) AS week_start, count(*) AS trips, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL) w LEFT JOIN (SELECT CAST(date_trunc('week', tpep_pickup_datetime) AS DATE) AS week_start, count(*) AS trips FROM trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL) p ON p.week_start = w.week_start - INTERVAL 7 DAY
