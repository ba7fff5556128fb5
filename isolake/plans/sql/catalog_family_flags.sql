WITH r AS (
  SELECT DISTINCT run_name,
    CASE WHEN starts_with(id, 'CON') THEN split_part(id, '-', 1) ELSE substring(id, 1, 12) END AS wgs_id,
    CASE WHEN beta_lactam_genes IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A', 'Not detected') THEN NULL ELSE beta_lactam_genes END AS bl,
    CASE WHEN other_ar_genes IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A', 'Not detected') THEN NULL ELSE other_ar_genes END AS ot
  FROM run_summaries
), g AS (
  SELECT run_name, wgs_id,
    coalesce(string_split(replace(bl, '"', ''), ','), []) || coalesce(string_split(replace(ot, '"', ''), ','), []) AS items
  FROM r
), s AS (
  SELECT DISTINCT run_name, wgs_id, split_part(unnest(CASE WHEN len(items) = 0 THEN ['Not detected'] ELSE items END), '_', 1) AS gene_symbol FROM g
), fam AS (SELECT allele, min(gene_family) AS family FROM gene_catalog WHERE allele IS NOT NULL GROUP BY allele),
f AS (
  SELECT s.run_name, s.wgs_id, coalesce(fam.family, regexp_replace(s.gene_symbol, '-[^-]*$', '')) AS family
  FROM s LEFT JOIN fam ON fam.allele = s.gene_symbol
)
SELECT run_name, wgs_id, bool_or(family = 'blaKPC') AS blaKPC, bool_or(family = 'blaNDM') AS blaNDM,
  bool_or(family = 'blaVIM') AS blaVIM, bool_or(family = 'blaIMP') AS blaIMP, bool_or(family = 'blaOXA') AS blaOXA
FROM f GROUP BY run_name, wgs_id
