-- raw_trip_landing: reference statement over the input tables (DuckDB).
SELECT source_file, line_no, line FROM trip_csv_lines
