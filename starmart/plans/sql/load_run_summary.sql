-- load_run_summary: reference statement over the input tables (DuckDB).
WITH e AS (SELECT DISTINCT * FROM load_log)
SELECT run_id, min(file_id) AS file_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, ['land','parse','clean','model','publish'][max(CASE stage WHEN 'land' THEN 0 WHEN 'parse' THEN 1 WHEN 'clean' THEN 2 WHEN 'model' THEN 3 WHEN 'publish' THEN 4 END) + 1] AS last_stage, CASE WHEN bool_or(status = 'failed') THEN 'failed' WHEN bool_or(status = 'succeeded' AND stage = 'publish') THEN 'succeeded' ELSE 'stopped' END AS outcome, count(*) AS events FROM e GROUP BY run_id
