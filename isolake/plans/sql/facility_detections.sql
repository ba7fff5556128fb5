WITH s AS (
  SELECT DISTINCT CASE WHEN starts_with(id, 'CON') THEN split_part(id, '-', 1) ELSE substring(id, 1, 12) END AS wgs_id,
    CASE WHEN regexp_matches(split_part(run_name, '_', 2), '^[0-9]{6}$') THEN CAST(try_strptime('20' || split_part(run_name, '_', 2), '%Y%m%d') AS DATE) END AS run,
    split_part(unnest(string_split(replace(CASE WHEN beta_lactam_genes IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN NULL ELSE beta_lactam_genes END, '"', ''), ',')), '_', 1) AS gene
  FROM run_summaries WHERE auto_qc_outcome = 'PASS' AND NOT starts_with(id, 'CON')
), c AS (
  SELECT allele, CASE WHEN regexp_matches(product_name, '\bOXA-24\b|\bOXA-40\b') THEN 'blaOXA-24/40'
    WHEN regexp_matches(product_name, '\bOXA-58\b') THEN 'blaOXA-58' WHEN regexp_matches(product_name, '\bOXA-23\b') THEN 'blaOXA-23'
    WHEN regexp_matches(product_name, '\bOXA-48\b') THEN 'blaOXA-48' END AS family
  FROM gene_catalog
), f AS (
  SELECT s.wgs_id, s.run, coalesce(c.family, CASE WHEN left(gene, 6) IN ('blaKPC', 'blaNDM', 'blaVIM', 'blaIMP') THEN left(gene, 6) END) AS family
  FROM s LEFT JOIN c ON c.allele = s.gene AND c.family IS NOT NULL
), m AS (
  SELECT f.*, coalesce(submitter, 'missing') AS submitter
  FROM f LEFT JOIN (SELECT DISTINCT hai_wgs_id, submitter FROM sample_manifest WHERE submitter IS NOT NULL) ON hai_wgs_id = wgs_id WHERE family IS NOT NULL
), d AS (SELECT *, min(run) OVER (PARTITION BY submitter, family) AS first_run FROM m)
SELECT submitter, family, count(DISTINCT wgs_id) AS n_isolates, first_run, min(wgs_id) FILTER (WHERE run = first_run) AS first_isolate
FROM d GROUP BY submitter, family, first_run
