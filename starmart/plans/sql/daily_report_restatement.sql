-- daily_report_restatement: reference statement over the input tables (DuckDB).
WITH known AS (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, min(received_at) AS known_at FROM trip_records GROUP BY ALL),
daily AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) FILTER (WHERE known_at <= CAST(CAST(tpep_pickup_datetime AS DATE) + INTERVAL 8 DAY AS TIMESTAMP)) AS first_trips, count(*) AS final_trips, coalesce(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) FILTER (WHERE known_at <= CAST(CAST(tpep_pickup_datetime AS DATE) + INTERVAL 8 DAY AS TIMESTAMP)) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS first_revenue, coalesce(CAST(SUM(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS final_revenue FROM known WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT pickup_date, first_trips, final_trips, final_trips - first_trips AS late_trips, first_revenue, final_revenue FROM daily WHERE final_trips <> first_trips
