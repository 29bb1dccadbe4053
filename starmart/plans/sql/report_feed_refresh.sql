-- report_feed_refresh: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, min(CAST(received_at AS DATE)) AS received_date FROM trip_records GROUP BY ALL),
added AS (
  SELECT received_date, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pick_year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pick_month,
    CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'Unknown' END AS payment_type_name,
    count(*) AS trips, sum(CAST(fare_amount AS DECIMAL(18,2))) AS fare, sum(CAST(tip_amount AS DECIMAL(18,2))) AS tip, sum(CAST(total_amount AS DECIMAL(18,2))) AS total
  FROM trips GROUP BY ALL)
SELECT received_date, pick_year, pick_month, payment_type_name, CAST(sum(trips) OVER so_far AS BIGINT) AS trips,
  CAST(sum(fare) OVER so_far AS DECIMAL(18,2)) AS fare_total, CAST(sum(tip) OVER so_far AS DECIMAL(18,2)) AS tip_total,
  CAST(sum(total) OVER so_far AS DECIMAL(18,2)) AS total_amount_total
FROM added WINDOW so_far AS (PARTITION BY pick_year, pick_month, payment_type_name ORDER BY received_date)
