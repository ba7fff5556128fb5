WITH d AS (
  SELECT *, CASE WHEN starts_with(id, 'CON') THEN split_part(id, '-', 1) ELSE substring(id, 1, 12) END AS wgs_id,
    CASE WHEN beta_lactam_genes IS NULL OR beta_lactam_genes IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A')
         THEN 'Not detected' ELSE beta_lactam_genes END AS bl,
    CASE WHEN other_ar_genes IS NULL OR other_ar_genes IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A')
         THEN 'Not detected' ELSE other_ar_genes END AS ot
  FROM (SELECT DISTINCT * FROM run_summaries)
), s AS (SELECT *, list_transform(string_split(replace(bl, '"', ''), ','), lambda x: split_part(x, '_', 1)) AS syms FROM d),
r AS (
  SELECT DISTINCT run_name,
    CASE WHEN starts_with(id, 'CON') THEN split_part(id, '-', 1) ELSE substring(id, 1, 12) END AS wgs_id,
    CASE WHEN beta_lactam_genes IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A', 'Not detected') THEN NULL ELSE beta_lactam_genes END AS bl,
    CASE WHEN other_ar_genes IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A', 'Not detected') THEN NULL ELSE other_ar_genes END AS ot
  FROM run_summaries WHERE auto_qc_outcome = 'PASS'
), g AS (
  SELECT run_name, wgs_id,
    coalesce(string_split(replace(bl, '"', ''), ','), []) || coalesce(string_split(replace(ot, '"', ''), ','), []) AS items
  FROM r
), sym AS (
  SELECT DISTINCT run_name, wgs_id, split_part(unnest(CASE WHEN len(items) = 0 THEN ['Not detected'] ELSE items END), '_', 1) AS gene_symbol FROM g
), k AS (SELECT DISTINCT coalesce(allele, gene_family) AS key, product_name FROM gene_catalog),
fam AS (
  SELECT sym.run_name, sym.wgs_id,
    CASE WHEN regexp_matches(k.product_name, '\bOXA-24\b|\bOXA-40\b') THEN 'blaOXA-24/40'
         WHEN regexp_matches(k.product_name, '\bOXA-58\b') THEN 'blaOXA-58'
         WHEN regexp_matches(k.product_name, '\bOXA-23\b') THEN 'blaOXA-23'
         WHEN regexp_matches(k.product_name, '\bOXA-48\b') THEN 'blaOXA-48' END AS family
  FROM sym LEFT JOIN k ON sym.gene_symbol = k.key
), oxa AS (
  SELECT run_name, wgs_id, bool_or(family = 'blaOXA-48') AS o48, bool_or(family = 'blaOXA-23') AS o23,
    bool_or(family = 'blaOXA-24/40') AS o2440, bool_or(family = 'blaOXA-58') AS o58
  FROM fam GROUP BY run_name, wgs_id
), m AS (SELECT hai_wgs_id, min(specimen_key) AS specimen_key FROM sample_manifest GROUP BY hai_wgs_id)
SELECT s.run_name, s.wgs_id, CASE WHEN m.specimen_key NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN m.specimen_key ELSE 'missing' END AS specimen_id, CASE WHEN s.species NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN s.species ELSE 'missing' END AS species,
  CASE WHEN len(list_filter(syms, lambda x: starts_with(x, 'blaKPC'))) > 0 THEN 'DETECTED' ELSE 'NOT_DETECTED' END AS blaKPC,
  CASE WHEN len(list_filter(syms, lambda x: starts_with(x, 'blaNDM'))) > 0 THEN 'DETECTED' ELSE 'NOT_DETECTED' END AS blaNDM,
  CASE WHEN coalesce(o48, false) THEN 'DETECTED' ELSE 'NOT_DETECTED' END AS blaOXA_48,
  CASE WHEN len(list_filter(syms, lambda x: starts_with(x, 'blaVIM'))) > 0 THEN 'DETECTED' ELSE 'NOT_DETECTED' END AS blaVIM,
  CASE WHEN len(list_filter(syms, lambda x: starts_with(x, 'blaIMP'))) > 0 THEN 'DETECTED' ELSE 'NOT_DETECTED' END AS blaIMP,
  CASE WHEN coalesce(o23, false) THEN 'DETECTED' ELSE 'NOT_DETECTED' END AS blaOXA_23,
  CASE WHEN coalesce(o2440, false) THEN 'DETECTED' ELSE 'NOT_DETECTED' END AS blaOXA_24_40,
  CASE WHEN coalesce(o58, false) THEN 'DETECTED' ELSE 'NOT_DETECTED' END AS blaOXA_58,
  CASE WHEN hypervirulence_genes NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN hypervirulence_genes ELSE 'missing' END AS hypervirulence_genes, CASE WHEN mlst_1 NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN mlst_1 ELSE 'missing' END AS mlst_1,
  CASE WHEN mlst_2 NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN mlst_2 ELSE 'missing' END AS mlst_2, CASE WHEN auto_qc_outcome NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN auto_qc_outcome ELSE 'missing' END AS auto_qc_outcome,
  CASE WHEN auto_qc_failure_reason NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN auto_qc_failure_reason ELSE 'missing' END AS auto_qc_failure_reason, CASE WHEN estimated_coverage NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN estimated_coverage ELSE 'missing' END AS estimated_coverage,
  CASE WHEN genome_length NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN genome_length ELSE 'missing' END AS genome_length, CASE WHEN assembly_ratio_stdev NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN assembly_ratio_stdev ELSE 'missing' END AS assembly_ratio_stdev,
  CASE WHEN scaffolds_over_500bp NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN scaffolds_over_500bp ELSE 'missing' END AS scaffolds_over_500bp, CASE WHEN gc_percent NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN gc_percent ELSE 'missing' END AS gc_percent,
  bl AS beta_lactam_genes, ot AS other_ar_genes,
  CASE WHEN taxa_confidence NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN taxa_confidence ELSE 'missing' END AS taxa_confidence, CASE WHEN taxa_coverage NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN taxa_coverage ELSE 'missing' END AS taxa_coverage,
  CASE WHEN taxa_source NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN taxa_source ELSE 'missing' END AS taxa_source, CASE WHEN kraken2_trimd NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN kraken2_trimd ELSE 'missing' END AS kraken2_trimd,
  CASE WHEN kraken2_weighted NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN kraken2_weighted ELSE 'missing' END AS kraken2_weighted, s.id
FROM s LEFT JOIN oxa ON oxa.run_name = s.run_name AND oxa.wgs_id = s.wgs_id
  LEFT JOIN m ON m.hai_wgs_id = s.wgs_id
