WITH r AS (SELECT DISTINCT run_name, id, beta_lactam_genes, other_ar_genes FROM (SELECT * FROM run_summaries QUALIFY row_number() OVER (PARTITION BY run_name, id ORDER BY landed_at DESC) = 1)),
l AS (SELECT run_name, id, beta_lactam_genes AS v, 1 AS li FROM r UNION ALL SELECT run_name, id, other_ar_genes, 2 FROM r),
items AS (
  SELECT run_name, id, li,
    list_filter(list_transform(string_split(replace(v, '"', ''), ','), lambda x: trim(x)), lambda x: x <> '') AS it
  FROM l WHERE v IS NOT NULL AND v NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A')
),
e AS (SELECT DISTINCT run_name, id, li, unnest(range(1, len(it) + 1)) AS pos, split_part(unnest(it), '_', 1) AS gene_symbol FROM items)
SELECT gene_symbol, count(*) AS n_rows, count(DISTINCT (run_name, id)) AS n_samples
FROM e WHERE gene_symbol NOT IN (SELECT coalesce(allele, gene_family) FROM gene_catalog)
GROUP BY gene_symbol
