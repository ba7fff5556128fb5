WITH r AS (
  SELECT DISTINCT run_name,
    CASE WHEN starts_with(id, 'CON') THEN split_part(id, '-', 1) ELSE substring(id, 1, 12) END AS wgs_id,
    CASE WHEN beta_lactam_genes IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A', 'Not detected') THEN NULL ELSE beta_lactam_genes END AS bl,
    CASE WHEN other_ar_genes IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A', 'Not detected') THEN NULL ELSE other_ar_genes END AS ot
  FROM run_summaries WHERE auto_qc_outcome = 'PASS'
), g AS (
  SELECT run_name, wgs_id,
    coalesce(string_split(replace(bl, '"', ''), ','), []) || coalesce(string_split(replace(ot, '"', ''), ','), []) AS items
  FROM r
), s AS (
  SELECT DISTINCT run_name, wgs_id, split_part(unnest(CASE WHEN len(items) = 0 THEN ['Not detected'] ELSE items END), '_', 1) AS gene_symbol FROM g
), k AS (SELECT DISTINCT coalesce(allele, gene_family) AS key, product_name FROM gene_catalog)
SELECT DISTINCT s.run_name, s.wgs_id, s.gene_symbol, coalesce(k.product_name, 'Description not found') AS product_name
FROM s LEFT JOIN k ON s.gene_symbol = k.key
