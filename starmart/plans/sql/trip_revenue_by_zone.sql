-- trip_revenue_by_zone: reference statement over the input tables (DuckDB).
WITH trips AS (SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, pickup_longitude, pickup_latitude, RatecodeID, store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount FROM trip_records),
sides AS (SELECT zone_id, zone_name, boundary[i] AS a, boundary[i % len(boundary) + 1] AS b FROM (SELECT *, unnest(range(1, len(boundary) + 1)) AS i FROM zones)),
points AS (SELECT pickup_longitude AS lon, pickup_latitude AS lat FROM trips UNION SELECT dropoff_longitude, dropoff_latitude FROM trips),
placed AS (
  SELECT lon, lat, zone_id, any_value(zone_name) AS zone_name
  FROM points JOIN sides ON (a.lat > lat) <> (b.lat > lat) AND lon < a.lon + (lat - a.lat) / (b.lat - a.lat) * (b.lon - a.lon)
  GROUP BY lon, lat, zone_id HAVING count(*) % 2 = 1)
SELECT p.zone_id AS pickup_zone_id, any_value(p.zone_name) AS pickup_zone, d.zone_id AS dropoff_zone_id, any_value(d.zone_name) AS dropoff_zone,
  count(*) AS trips, CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM trips LEFT JOIN placed p ON p.lon = pickup_longitude AND p.lat = pickup_latitude LEFT JOIN placed d ON d.lon = dropoff_longitude AND d.lat = dropoff_latitude
GROUP BY p.zone_id, d.zone_id
