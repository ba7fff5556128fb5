WITH c AS (
  SELECT run_name, substring(id, 1, 12) AS wgs_id, arg_min(species, id) AS species
  FROM run_summaries WHERE auto_qc_outcome = 'PASS' AND NOT starts_with(id, 'CON')
  GROUP BY run_name, substring(id, 1, 12)
), m AS (SELECT hai_wgs_id, min(source_site) AS source_site FROM sample_manifest GROUP BY hai_wgs_id)
SELECT run_name, wgs_id AS sample_name, '' AS sample_title,
  CASE WHEN species = 'Staphylococcus aureus' THEN 'PRJNA533550'
       WHEN species IN ('Neisseria meningitidis', 'Haemophilus influenzae') THEN 'PRJNA1170207'
       WHEN species = 'Neisseria gonorrhea' THEN 'PRJNA894547'
       ELSE 'PRJNA288601' END AS bioproject_accession,
  species AS organism, CAST(year(current_date) AS INTEGER) AS collection_date, 'USA' AS geo_loc_name, 'Homo sapiens' AS host,
  'missing' AS host_disease, wgs_id AS isolate, m.source_site AS isolation_source, 'whole organism' AS sample_type
FROM c LEFT JOIN m ON m.hai_wgs_id = c.wgs_id
