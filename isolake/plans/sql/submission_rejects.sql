WITH c AS (
  SELECT DISTINCT run_name, substring(id, 1, 12) AS wgs_id FROM run_summaries
  WHERE auto_qc_outcome = 'PASS' AND NOT starts_with(id, 'CON')
), n AS (
  SELECT c.run_name, c.wgs_id, count(r.path) AS n_files
  FROM c LEFT JOIN read_files r ON r.run_name = c.run_name AND starts_with(regexp_extract(r.path, '[^/]*$', 0), c.wgs_id)
  GROUP BY c.run_name, c.wgs_id
), x AS (
  SELECT run_name, wgs_id, n_files,
    CASE WHEN NOT (starts_with(split_part(run_name, '_', 3), 'M') OR starts_with(split_part(run_name, '_', 3), 'V')) THEN 'instrument'
         WHEN n_files < 2 THEN 'files' END AS reason
  FROM n
)
SELECT run_name, wgs_id, reason, n_files FROM x WHERE reason IS NOT NULL
