-- peak_trips_under_way: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records),
kept AS (SELECT tpep_pickup_datetime AS s, tpep_dropoff_datetime AS e FROM trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
moments AS (SELECT s AS moment FROM kept UNION SELECT date_trunc('day', s) FROM kept),
under_way AS (SELECT m.moment, (SELECT count(*) FROM kept WHERE s <= m.moment) - (SELECT count(*) FROM kept WHERE e <= m.moment) AS n FROM moments m)
SELECT CAST(moment AS DATE) AS service_date, n AS peak_trips, moment AS peak_at FROM under_way
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
