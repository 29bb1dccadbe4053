-- dimension_growth_by_week: reference statement over the input tables (DuckDB).
WITH p AS (SELECT CAST(date_trunc('week', min(received_at)) AS DATE) AS week_start FROM trip_records GROUP BY pickup_latitude, pickup_longitude),
d AS (SELECT CAST(date_trunc('week', min(received_at)) AS DATE) AS week_start FROM trip_records GROUP BY dropoff_latitude, dropoff_longitude),
pc AS (SELECT week_start, count(*) AS n FROM p GROUP BY ALL), dc AS (SELECT week_start, count(*) AS n FROM d GROUP BY ALL)
SELECT coalesce(pc.week_start, dc.week_start) AS week_start, coalesce(pc.n, 0) AS new_pickup_points, coalesce(dc.n, 0) AS new_dropoff_points FROM pc FULL JOIN dc ON pc.week_start = dc.week_start
