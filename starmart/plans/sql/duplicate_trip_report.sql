-- duplicate_trip_report: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records),
clean AS (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, CAST(row_number() OVER (ORDER BY VendorID NULLS FIRST, tpep_pickup_datetime NULLS FIRST, tpep_dropoff_datetime NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST, pickup_longitude NULLS FIRST, pickup_latitude NULLS FIRST, RatecodeID NULLS FIRST, store_and_fwd_flag NULLS FIRST, dropoff_longitude NULLS FIRST, dropoff_latitude NULLS FIRST, payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST, total_amount NULLS FIRST) - 1 AS BIGINT) AS trip_id FROM trips),
copies AS (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, count(*) AS copies, count(DISTINCT source_file) AS files, min(received_at) AS first_received_at, max(received_at) AS last_received_at FROM trip_records GROUP BY ALL HAVING count(*) > 1)
SELECT c.trip_id, k.copies, k.files, k.first_received_at, k.last_received_at FROM copies k JOIN clean c ON c.VendorID IS NOT DISTINCT FROM k.VendorID AND c.tpep_pickup_datetime IS NOT DISTINCT FROM k.tpep_pickup_datetime AND c.tpep_dropoff_datetime IS NOT DISTINCT FROM k.tpep_dropoff_datetime AND c.passenger_count IS NOT DISTINCT FROM k.passenger_count AND c.trip_distance IS NOT DISTINCT FROM k.trip_distance AND c.pickup_longitude IS NOT DISTINCT FROM k.pickup_longitude AND c.pickup_latitude IS NOT DISTINCT FROM k.pickup_latitude AND c.RatecodeID IS NOT DISTINCT FROM k.RatecodeID AND c.store_and_fwd_flag IS NOT DISTINCT FROM k.store_and_fwd_flag AND c.dropoff_longitude IS NOT DISTINCT FROM k.dropoff_longitude AND c.dropoff_latitude IS NOT DISTINCT FROM k.dropoff_latitude AND c.payment_type IS NOT DISTINCT FROM k.payment_type AND c.fare_amount IS NOT DISTINCT FROM k.fare_amount AND c.extra IS NOT DISTINCT FROM k.extra AND c.mta_tax IS NOT DISTINCT FROM k.mta_tax AND c.tip_amount IS NOT DISTINCT FROM k.tip_amount AND c.tolls_amount IS NOT DISTINCT FROM k.tolls_amount AND c.improvement_surcharge IS NOT DISTINCT FROM k.improvement_surcharge AND c.total_amount IS NOT DISTINCT FROM k.total_amount
