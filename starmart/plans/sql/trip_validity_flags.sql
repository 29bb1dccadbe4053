-- trip_validity_flags: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records),
clean AS (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, CAST(row_number() OVER (ORDER BY VendorID NULLS FIRST, tpep_pickup_datetime NULLS FIRST, tpep_dropoff_datetime NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST, pickup_longitude NULLS FIRST, pickup_latitude NULLS FIRST, RatecodeID NULLS FIRST, store_and_fwd_flag NULLS FIRST, dropoff_longitude NULLS FIRST, dropoff_latitude NULLS FIRST, payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST, total_amount NULLS FIRST) - 1 AS BIGINT) AS trip_id FROM trips),
flagged AS (SELECT *, NOT (null_time OR time_order OR out_of_span OR zero_point OR bad_distance OR negative_amount OR unknown_code OR total_mismatch) AS valid FROM (SELECT *, tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL AS null_time, coalesce(tpep_dropoff_datetime < tpep_pickup_datetime, false) AS time_order, coalesce(tpep_pickup_datetime < TIMESTAMP '2025-12-01 00:00:00' OR tpep_pickup_datetime >= TIMESTAMP '2026-04-06 00:00:00', false) AS out_of_span, coalesce(pickup_latitude = 0 AND pickup_longitude = 0, false) OR coalesce(dropoff_latitude = 0 AND dropoff_longitude = 0, false) AS zero_point, trip_distance IS NULL OR trip_distance < 0 OR trip_distance > 500 AS bad_distance, coalesce(total_amount < 0, false) AS negative_amount, coalesce(RatecodeID IS NULL OR payment_type IS NULL OR RatecodeID NOT BETWEEN 1 AND 6 OR payment_type NOT BETWEEN 1 AND 6, true) AS unknown_code, total_amount IS NULL OR abs(total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0))) > 0.005 AS total_mismatch FROM clean))
SELECT trip_id, null_time, time_order, out_of_span, zero_point, bad_distance, negative_amount, unknown_code, total_mismatch, valid FROM flagged
