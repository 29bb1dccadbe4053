-- datetime_dim: reference statement over the input tables (DuckDB).
SELECT datetime_id, tpep_pickup_datetime, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pick_hour, CAST(day(tpep_pickup_datetime) AS INTEGER) AS pick_day, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pick_month, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pick_year, CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pick_weekday, tpep_dropoff_datetime, CAST(hour(tpep_dropoff_datetime) AS INTEGER) AS drop_hour, CAST(day(tpep_dropoff_datetime) AS INTEGER) AS drop_day, CAST(month(tpep_dropoff_datetime) AS INTEGER) AS drop_month, CAST(year(tpep_dropoff_datetime) AS INTEGER) AS drop_year, CAST(dayofweek(tpep_dropoff_datetime) + 1 AS INTEGER) AS drop_weekday FROM (SELECT CAST(row_number() OVER (ORDER BY tpep_pickup_datetime NULLS FIRST, tpep_dropoff_datetime NULLS FIRST) - 1 AS BIGINT) AS datetime_id, * FROM (SELECT DISTINCT tpep_pickup_datetime, tpep_dropoff_datetime FROM trip_records))
