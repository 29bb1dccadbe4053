-- running_daily_revenue: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records)
SELECT VendorID, pickup_date, revenue, CAST(sum(revenue) OVER (PARTITION BY VendorID ORDER BY pickup_date) AS DECIMAL(18,2)) AS running_revenue FROM (SELECT VendorID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, coalesce(CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS revenue FROM trips WHERE tpep_pickup_datetime IS NOT NULL AND VendorID IS NOT NULL GROUP BY ALL)
