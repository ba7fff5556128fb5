SELECT DISTINCT id,
       CASE WHEN starts_with(id, 'CON') THEN split_part(id, '-', 1) ELSE substring(id, 1, 12) END AS wgs_id,
       starts_with(id, 'CON') AS is_control
FROM run_summaries
