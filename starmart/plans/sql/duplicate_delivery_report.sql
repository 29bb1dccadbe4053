-- duplicate_delivery_report: reference statement over the input tables (DuckDB).
WITH pairs AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, source_file FROM trip_records),
shared AS (SELECT source_file, count(*) AS n FROM (SELECT source_file, count(*) OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount) AS nf FROM pairs) WHERE nf > 1 GROUP BY ALL),
rep AS (SELECT source_file, count(*) AS landings, count(DISTINCT content_sha1) AS digests, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at FROM landed_files GROUP BY ALL HAVING count(*) > 1)
SELECT r.source_file, r.landings, r.digests, r.first_landed_at, r.last_landed_at, CAST(coalesce(s.n, 0) AS BIGINT) AS shared_trips FROM rep r LEFT JOIN shared s ON s.source_file = r.source_file
