SELECT DISTINCT
  CASE WHEN species IS NULL THEN 'missing' ELSE split_part(species, ' ', 1) || '_' || split_part(species, ' ', 2) END AS folder,
  run_name, substring(id, 1, 12) AS wgs_id
FROM run_summaries WHERE auto_qc_outcome = 'PASS' AND NOT starts_with(id, 'CON')
