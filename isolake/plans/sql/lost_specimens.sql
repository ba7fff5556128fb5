WITH s AS (
  SELECT run_name, CASE WHEN starts_with(name, 'CON') THEN split_part(name, '-', 1) ELSE substring(name, 1, 12) END AS wgs_id, 1 AS r, 0 AS s, 0 AS m
  FROM (SELECT run_name, regexp_extract(path, '[^/]*$') AS name FROM read_files) WHERE regexp_matches(name, '\.(fastq|fq)(\.gz)?$')
  UNION ALL SELECT run_name, CASE WHEN starts_with(id, 'CON') THEN split_part(id, '-', 1) ELSE substring(id, 1, 12) END, 0, 1, 0 FROM run_summaries
  UNION ALL SELECT sheet_name, hai_wgs_id, 0, 0, 1 FROM sample_manifest
)
SELECT run_name, wgs_id, max(r) = 1 AS has_reads, max(s) = 1 AS has_summary, max(m) = 1 AS has_sheet
FROM s WHERE NOT starts_with(wgs_id, 'CON') GROUP BY run_name, wgs_id HAVING max(r) + max(s) + max(m) < 3
