WITH d AS (
  SELECT *, CASE WHEN starts_with(id, 'CON') THEN split_part(id, '-', 1) ELSE substring(id, 1, 12) END AS wgs_id
  FROM (SELECT DISTINCT * FROM run_summaries) WHERE NOT starts_with(id, 'CON')
), s AS (
  SELECT run_name, id, wgs_id, species FROM (
    SELECT *, row_number() OVER (PARTITION BY wgs_id ORDER BY landed_at DESC, run_name DESC, id DESC) AS k FROM d
  ) WHERE k = 1 AND auto_qc_outcome = 'PASS'
), n AS (SELECT * FROM run_summaries QUALIFY row_number() OVER (PARTITION BY run_name, id ORDER BY landed_at DESC) = 1),
l AS (
  SELECT run_name, id, beta_lactam_genes AS v FROM n
  UNION ALL SELECT run_name, id, other_ar_genes FROM n
), items AS (
  SELECT run_name, id,
    list_filter(list_transform(string_split(replace(v, '"', ''), ','), lambda x: trim(x)), lambda x: x <> '') AS it
  FROM l WHERE v IS NOT NULL AND v NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A')
), g AS (SELECT DISTINCT run_name, id, split_part(unnest(it), '_', 1) AS gene_symbol FROM items),
per AS (SELECT DISTINCT s.species, s.wgs_id, g.gene_symbol FROM s JOIN g ON g.run_name = s.run_name AND g.id = s.id),
c AS (SELECT species, gene_symbol, count(*) AS n_samples FROM per GROUP BY species, gene_symbol),
t AS (SELECT species, count(*) AS n_species_samples FROM s GROUP BY species)
SELECT c.species, c.gene_symbol, c.n_samples, t.n_species_samples, c.n_samples / t.n_species_samples AS share
FROM c JOIN t ON c.species IS NOT DISTINCT FROM t.species
