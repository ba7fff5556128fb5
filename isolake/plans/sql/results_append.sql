SELECT CASE WHEN starts_with(id, 'CON') THEN split_part(id, '-', 1) ELSE substring(id, 1, 12) END AS wgs_id,
  run_name, id, auto_qc_outcome, species, current_date AS analysis_date
FROM (SELECT DISTINCT * FROM run_summaries)
