-- fact_scd_vendor: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records),
clean AS (SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, CAST(row_number() OVER (ORDER BY VendorID NULLS FIRST, tpep_pickup_datetime NULLS FIRST, tpep_dropoff_datetime NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST, pickup_longitude NULLS FIRST, pickup_latitude NULLS FIRST, RatecodeID NULLS FIRST, store_and_fwd_flag NULLS FIRST, dropoff_longitude NULLS FIRST, dropoff_latitude NULLS FIRST, payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST, total_amount NULLS FIRST) - 1 AS BIGINT) AS trip_id FROM trips),
counted AS (SELECT * FROM vendor_attributes WHERE valid_to IS NULL OR valid_to > valid_from QUALIFY row_number() OVER (PARTITION BY VendorID, valid_from ORDER BY record_id DESC) = 1),
spans AS (SELECT *, least(coalesce(valid_to, 'infinity'), coalesce(lead(valid_from) OVER (PARTITION BY VendorID ORDER BY valid_from), 'infinity')) AS ends FROM counted),
starts AS (SELECT * FROM spans s WHERE NOT EXISTS (SELECT * FROM spans p WHERE p.VendorID = s.VendorID AND p.ends = s.valid_from AND p.vendor_name = s.vendor_name AND p.licence = s.licence)),
versions AS (SELECT f.*, (SELECT min(l.ends) FROM spans l WHERE l.VendorID = f.VendorID AND l.valid_from >= f.valid_from
  AND NOT EXISTS (SELECT * FROM spans n WHERE n.VendorID = l.VendorID AND n.valid_from = l.ends AND n.vendor_name = l.vendor_name AND n.licence = l.licence)) AS until FROM starts f)
SELECT trip_id, c.VendorID, tpep_pickup_datetime, total_amount, record_id AS vendor_key, vendor_name, licence, valid_from, CASE WHEN until < 'infinity' THEN until END AS valid_to
FROM clean c LEFT JOIN versions v ON v.VendorID = c.VendorID AND tpep_pickup_datetime >= valid_from AND tpep_pickup_datetime < until
