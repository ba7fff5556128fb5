WITH c AS (
  SELECT DISTINCT run_name, substring(id, 1, 12) AS wgs_id FROM run_summaries
  WHERE auto_qc_outcome = 'PASS' AND NOT starts_with(substring(id, 1, 12), 'CON') AND NOT starts_with(id, 'CON')
), f AS (
  SELECT c.run_name, c.wgs_id, regexp_extract(r.path, '[^/]*$', 0) AS file_name,
    row_number() OVER (PARTITION BY c.run_name, c.wgs_id ORDER BY regexp_extract(r.path, '[^/]*$', 0), r.path) AS k
  FROM c JOIN read_files r ON r.run_name = c.run_name AND starts_with(regexp_extract(r.path, '[^/]*$', 0), c.wgs_id)
), two AS (
  SELECT run_name, wgs_id, max(file_name) FILTER (WHERE k = 1) AS filename, max(file_name) FILTER (WHERE k = 2) AS filename2
  FROM f GROUP BY run_name, wgs_id
), m AS (
  SELECT *, CASE WHEN starts_with(split_part(run_name, '_', 3), 'M') THEN 'Illumina MiSeq'
                 WHEN starts_with(split_part(run_name, '_', 3), 'V') THEN 'NextSeq 2000' END AS instrument_model
  FROM two WHERE filename2 IS NOT NULL
)
SELECT run_name, wgs_id AS sample_name, wgs_id AS library_id, 'Illumina sequencing of ' || wgs_id AS title,
  'WGS' AS library_strategy, 'GENOMIC' AS library_source, 'RANDOM' AS library_selection, 'PAIRED' AS library_layout,
  'ILLUMINA' AS platform, instrument_model, 'Illumina DNA Prep' AS design_description, 'fastq' AS filetype, filename, filename2
FROM m WHERE instrument_model IS NOT NULL
