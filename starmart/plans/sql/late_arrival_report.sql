-- late_arrival_report: reference statement over the input tables (DuckDB).
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND epoch_us(received_at) - epoch_us(tpep_pickup_datetime) > CAST(8 AS BIGINT) * 86400 * 1000000) AS late_rows, max((epoch_us(received_at) - epoch_us(tpep_pickup_datetime)) / 3600000000.0) AS max_delay_hours FROM trip_records GROUP BY ALL
