-- fact_table_positional: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records),
clean AS (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, CAST(row_number() OVER (ORDER BY VendorID NULLS FIRST, tpep_pickup_datetime NULLS FIRST, tpep_dropoff_datetime NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST, pickup_longitude NULLS FIRST, pickup_latitude NULLS FIRST, RatecodeID NULLS FIRST, store_and_fwd_flag NULLS FIRST, dropoff_longitude NULLS FIRST, dropoff_latitude NULLS FIRST, payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST, total_amount NULLS FIRST) - 1 AS BIGINT) AS trip_id FROM trips),
datetime_dim AS (SELECT datetime_id, tpep_pickup_datetime, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pick_hour, CAST(day(tpep_pickup_datetime) AS INTEGER) AS pick_day, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pick_month, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pick_year, CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pick_weekday, tpep_dropoff_datetime, CAST(hour(tpep_dropoff_datetime) AS INTEGER) AS drop_hour, CAST(day(tpep_dropoff_datetime) AS INTEGER) AS drop_day, CAST(month(tpep_dropoff_datetime) AS INTEGER) AS drop_month, CAST(year(tpep_dropoff_datetime) AS INTEGER) AS drop_year, CAST(dayofweek(tpep_dropoff_datetime) + 1 AS INTEGER) AS drop_weekday FROM (SELECT CAST(row_number() OVER (ORDER BY tpep_pickup_datetime NULLS FIRST, tpep_dropoff_datetime NULLS FIRST) - 1 AS BIGINT) AS datetime_id, * FROM (SELECT DISTINCT tpep_pickup_datetime, tpep_dropoff_datetime FROM trip_records))),
passenger_count_dim AS (SELECT passenger_count_id, passenger_count FROM (SELECT CAST(row_number() OVER (ORDER BY passenger_count NULLS FIRST) - 1 AS BIGINT) AS passenger_count_id, * FROM (SELECT DISTINCT passenger_count FROM trip_records))),
trip_distance_dim AS (SELECT trip_distance_id, trip_distance FROM (SELECT CAST(row_number() OVER (ORDER BY trip_distance NULLS FIRST) - 1 AS BIGINT) AS trip_distance_id, * FROM (SELECT DISTINCT trip_distance FROM trip_records))),
rate_code_dim AS (SELECT rate_code_id, RatecodeID, CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' ELSE 'Unknown' END AS rate_code_name FROM (SELECT CAST(row_number() OVER (ORDER BY RatecodeID NULLS FIRST) - 1 AS BIGINT) AS rate_code_id, * FROM (SELECT DISTINCT RatecodeID FROM trip_records))),
pickup_location_dim AS (SELECT pickup_location_id, pickup_latitude, pickup_longitude FROM (SELECT CAST(row_number() OVER (ORDER BY pickup_latitude NULLS FIRST, pickup_longitude NULLS FIRST) - 1 AS BIGINT) AS pickup_location_id, * FROM (SELECT DISTINCT pickup_latitude, pickup_longitude FROM trip_records))),
dropoff_location_dim AS (SELECT dropoff_location_id, dropoff_latitude, dropoff_longitude FROM (SELECT CAST(row_number() OVER (ORDER BY dropoff_latitude NULLS FIRST, dropoff_longitude NULLS FIRST) - 1 AS BIGINT) AS dropoff_location_id, * FROM (SELECT DISTINCT dropoff_latitude, dropoff_longitude FROM trip_records))),
payment_type_dim AS (SELECT payment_type_id, payment_type, CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'Unknown' END AS payment_type_name FROM (SELECT CAST(row_number() OVER (ORDER BY payment_type NULLS FIRST) - 1 AS BIGINT) AS payment_type_id, * FROM (SELECT DISTINCT payment_type FROM trip_records))),
sizes AS (SELECT (SELECT count(*) FROM datetime_dim) AS n_datetime_dim, (SELECT count(*) FROM passenger_count_dim) AS n_passenger_count_dim, (SELECT count(*) FROM trip_distance_dim) AS n_trip_distance_dim, (SELECT count(*) FROM rate_code_dim) AS n_rate_code_dim, (SELECT count(*) FROM pickup_location_dim) AS n_pickup_location_dim, (SELECT count(*) FROM dropoff_location_dim) AS n_dropoff_location_dim, (SELECT count(*) FROM payment_type_dim) AS n_payment_type_dim),
fact AS (SELECT c.trip_id, c.VendorID, c.trip_id AS datetime_id, CASE WHEN c.trip_id < s.n_passenger_count_dim THEN c.trip_id END AS passenger_count_id, CASE WHEN c.trip_id < s.n_trip_distance_dim THEN c.trip_id END AS trip_distance_id, CASE WHEN c.trip_id < s.n_rate_code_dim THEN c.trip_id END AS rate_code_id, c.store_and_fwd_flag, CASE WHEN c.trip_id < s.n_pickup_location_dim THEN c.trip_id END AS pickup_location_id, CASE WHEN c.trip_id < s.n_dropoff_location_dim THEN c.trip_id END AS dropoff_location_id, CASE WHEN c.trip_id < s.n_payment_type_dim THEN c.trip_id END AS payment_type_id, c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.improvement_surcharge, c.total_amount FROM clean c, sizes s)
SELECT * FROM fact
