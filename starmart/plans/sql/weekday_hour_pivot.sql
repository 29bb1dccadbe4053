-- weekday_hour_pivot: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records)
SELECT CAST(h.h AS INTEGER) AS pick_hour, count(t.d) FILTER (WHERE t.d = 0)::BIGINT AS sun, count(t.d) FILTER (WHERE t.d = 1)::BIGINT AS mon, count(t.d) FILTER (WHERE t.d = 2)::BIGINT AS tue, count(t.d) FILTER (WHERE t.d = 3)::BIGINT AS wed, count(t.d) FILTER (WHERE t.d = 4)::BIGINT AS thu, count(t.d) FILTER (WHERE t.d = 5)::BIGINT AS fri, count(t.d) FILTER (WHERE t.d = 6)::BIGINT AS sat FROM range(24) h(h) LEFT JOIN (SELECT hour(tpep_pickup_datetime) AS hr, dayofweek(tpep_pickup_datetime) AS d FROM trips WHERE tpep_pickup_datetime IS NOT NULL) t ON t.hr = h.h GROUP BY h.h
