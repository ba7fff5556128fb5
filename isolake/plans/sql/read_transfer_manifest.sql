WITH c AS (
  SELECT DISTINCT run_name, substring(id, 1, 12) AS wgs_id FROM run_summaries
  WHERE auto_qc_outcome = 'PASS' AND NOT starts_with(id, 'CON')
), k AS (SELECT hai_wgs_id, min(specimen_key) AS sk FROM sample_manifest GROUP BY hai_wgs_id)
SELECT DISTINCT c.run_name, c.wgs_id, r.path, k.sk || '_' || regexp_extract(r.path, '[^/]*$', 0) AS target_name
FROM c JOIN read_files r ON r.run_name = c.run_name AND starts_with(regexp_extract(r.path, '[^/]*$', 0), c.wgs_id)
JOIN k ON k.hai_wgs_id = c.wgs_id
WHERE k.sk IS NOT NULL
