-- column_profile: reference statement over the input tables (DuckDB).
SELECT 'VendorID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE VendorID IS NULL) AS null_count, count(DISTINCT VendorID) AS distinct_values FROM trip_records
UNION ALL
SELECT 'tpep_pickup_datetime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_count, count(DISTINCT tpep_pickup_datetime) AS distinct_values FROM trip_records
UNION ALL
SELECT 'tpep_dropoff_datetime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS null_count, count(DISTINCT tpep_dropoff_datetime) AS distinct_values FROM trip_records
UNION ALL
SELECT 'passenger_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE passenger_count IS NULL) AS null_count, count(DISTINCT passenger_count) AS distinct_values FROM trip_records
UNION ALL
SELECT 'trip_distance' AS column_name, count(*) AS rows, count(*) FILTER (WHERE trip_distance IS NULL) AS null_count, count(DISTINCT trip_distance) AS distinct_values FROM trip_records
UNION ALL
SELECT 'pickup_longitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE pickup_longitude IS NULL) AS null_count, count(DISTINCT pickup_longitude) AS distinct_values FROM trip_records
UNION ALL
SELECT 'pickup_latitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE pickup_latitude IS NULL) AS null_count, count(DISTINCT pickup_latitude) AS distinct_values FROM trip_records
UNION ALL
SELECT 'RatecodeID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE RatecodeID IS NULL) AS null_count, count(DISTINCT RatecodeID) AS distinct_values FROM trip_records
UNION ALL
SELECT 'store_and_fwd_flag' AS column_name, count(*) AS rows, count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS null_count, count(DISTINCT store_and_fwd_flag) AS distinct_values FROM trip_records
UNION ALL
SELECT 'dropoff_longitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE dropoff_longitude IS NULL) AS null_count, count(DISTINCT dropoff_longitude) AS distinct_values FROM trip_records
UNION ALL
SELECT 'dropoff_latitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE dropoff_latitude IS NULL) AS null_count, count(DISTINCT dropoff_latitude) AS distinct_values FROM trip_records
UNION ALL
SELECT 'payment_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_type IS NULL) AS null_count, count(DISTINCT payment_type) AS distinct_values FROM trip_records
UNION ALL
SELECT 'fare_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fare_amount IS NULL) AS null_count, count(DISTINCT fare_amount) AS distinct_values FROM trip_records
UNION ALL
SELECT 'extra' AS column_name, count(*) AS rows, count(*) FILTER (WHERE extra IS NULL) AS null_count, count(DISTINCT extra) AS distinct_values FROM trip_records
UNION ALL
SELECT 'mta_tax' AS column_name, count(*) AS rows, count(*) FILTER (WHERE mta_tax IS NULL) AS null_count, count(DISTINCT mta_tax) AS distinct_values FROM trip_records
UNION ALL
SELECT 'tip_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tip_amount IS NULL) AS null_count, count(DISTINCT tip_amount) AS distinct_values FROM trip_records
UNION ALL
SELECT 'tolls_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tolls_amount IS NULL) AS null_count, count(DISTINCT tolls_amount) AS distinct_values FROM trip_records
UNION ALL
SELECT 'improvement_surcharge' AS column_name, count(*) AS rows, count(*) FILTER (WHERE improvement_surcharge IS NULL) AS null_count, count(DISTINCT improvement_surcharge) AS distinct_values FROM trip_records
UNION ALL
SELECT 'total_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_amount IS NULL) AS null_count, count(DISTINCT total_amount) AS distinct_values FROM trip_records
