-- monthly_revenue_rollup: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records)
SELECT CAST(3 - grouping(pick_year) - grouping(pick_month) - grouping(VendorID) AS INTEGER) AS level, pick_year, pick_month, VendorID, count(*) AS trips, CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue FROM (SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pick_year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pick_month FROM trips) GROUP BY ROLLUP (pick_year, pick_month, VendorID)
