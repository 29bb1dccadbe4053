-- open_data_release: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records),
sides AS (SELECT zone_id, borough, boundary[i] AS a, boundary[i % len(boundary) + 1] AS b FROM (SELECT *, unnest(range(1, len(boundary) + 1)) AS i FROM zones)),
points AS (SELECT pickup_longitude AS lon, pickup_latitude AS lat FROM trips UNION SELECT dropoff_longitude, dropoff_latitude FROM trips),
placed AS (
  SELECT lon, lat, zone_id, any_value(borough) AS borough
  FROM points JOIN sides ON (a.lat > lat) <> (b.lat > lat) AND lon < a.lon + (lat - a.lat) / (b.lat - a.lat) * (b.lon - a.lon)
  GROUP BY lon, lat, zone_id HAVING count(*) % 2 = 1),
located AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, p.zone_id AS pz, p.borough AS pb, d.zone_id AS dz, d.borough AS db, TRY_CAST(round(total_amount) AS BIGINT) AS dollars
  FROM trips JOIN placed p ON p.lon = pickup_longitude AND p.lat = pickup_latitude JOIN placed d ON d.lon = dropoff_longitude AND d.lat = dropoff_latitude
  WHERE tpep_pickup_datetime IS NOT NULL),
one AS (SELECT *, count(*) OVER (PARTITION BY hour, pz, dz) AS n FROM located),
two AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY hour, pb, db) AS n FROM one WHERE n < 5),
three AS (SELECT * EXCLUDE n, count(*) OVER (PARTITION BY CAST(hour AS DATE), pb, db) AS n FROM two WHERE n < 5)
SELECT 1 AS level, hour AS pickup_period, pz AS pickup_zone_id, pb AS pickup_borough, dz AS dropoff_zone_id, db AS dropoff_borough, dollars AS total_dollars FROM one WHERE n >= 5
UNION ALL SELECT 2, hour, NULL, pb, NULL, db, dollars FROM two WHERE n >= 5
UNION ALL SELECT 3, CAST(CAST(hour AS DATE) AS TIMESTAMP), NULL, pb, NULL, db, dollars FROM three WHERE n >= 5
