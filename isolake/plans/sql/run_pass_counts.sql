WITH r AS (SELECT DISTINCT * FROM run_summaries)
SELECT run_name, count(*) AS n_rows, count(*) FILTER (WHERE auto_qc_outcome = 'PASS') AS n_pass,
  count(DISTINCT CASE WHEN starts_with(id, 'CON') THEN split_part(id, '-', 1) ELSE substring(id, 1, 12) END) FILTER (WHERE auto_qc_outcome = 'PASS') AS n_pass_samples
FROM r GROUP BY run_name
