-- file_manifest_reconcile: reference statement over the input tables (DuckDB).
WITH delivered AS (SELECT source_file, sum(n) AS n FROM (SELECT source_file, count(*) AS n FROM trip_records GROUP BY ALL UNION ALL SELECT source_file, count(*) FROM trip_csv_lines WHERE line_no > 1 GROUP BY ALL) GROUP BY ALL)
SELECT l.file_id, l.source_file, l.declared_rows, CAST(coalesce(d.n, 0) AS BIGINT) AS actual_rows, CASE WHEN l.declared_rows IS NULL THEN 'undeclared' WHEN coalesce(d.n, 0) = 0 THEN 'missing' WHEN coalesce(d.n, 0) = l.declared_rows THEN 'match' ELSE 'mismatch' END AS status FROM landed_files l LEFT JOIN delivered d ON d.source_file = l.source_file
