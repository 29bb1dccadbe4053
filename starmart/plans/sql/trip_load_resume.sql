-- trip_load_resume: reference statement over the input tables (DuckDB).
WITH e AS (SELECT DISTINCT * FROM load_log),
f AS (SELECT file_id, count(DISTINCT run_id) AS runs, count(DISTINCT CASE WHEN status = 'failed' THEN (run_id, stage) END) AS failures, bool_or(status = 'succeeded' AND stage = 'land') AS ok_land, bool_or(status = 'succeeded' AND stage = 'parse') AS ok_parse, bool_or(status = 'succeeded' AND stage = 'clean') AS ok_clean, bool_or(status = 'succeeded' AND stage = 'model') AS ok_model, bool_or(status = 'succeeded' AND stage = 'publish') AS ok_publish FROM e GROUP BY file_id)
SELECT l.file_id, l.source_file, CASE WHEN NOT coalesce(ok_land, false) THEN 'land' WHEN NOT coalesce(ok_parse, false) THEN 'parse' WHEN NOT coalesce(ok_clean, false) THEN 'clean' WHEN NOT coalesce(ok_model, false) THEN 'model' WHEN NOT coalesce(ok_publish, false) THEN 'publish' END AS resume_stage, CAST(coalesce(f.runs, 0) AS BIGINT) AS runs, CAST(coalesce(f.failures, 0) AS BIGINT) AS failures FROM landed_files l LEFT JOIN f ON f.file_id = l.file_id WHERE NOT coalesce(f.ok_publish, false)
