WITH r AS (SELECT DISTINCT * FROM run_summaries WHERE NOT starts_with(id, 'CON'))
SELECT substring(id, 1, 12) AS wgs_id, count(*) AS n_rows, count(DISTINCT run_name) AS n_runs,
  count(*) FILTER (WHERE auto_qc_outcome = 'PASS') AS n_pass, string_agg(DISTINCT run_name, ',' ORDER BY run_name) AS runs
FROM r GROUP BY 1 HAVING count(DISTINCT (run_name, id)) > 1
