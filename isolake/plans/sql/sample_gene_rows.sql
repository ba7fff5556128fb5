WITH r AS (SELECT DISTINCT run_name, id, beta_lactam_genes, other_ar_genes FROM (SELECT * FROM run_summaries QUALIFY row_number() OVER (PARTITION BY run_name, id ORDER BY landed_at DESC) = 1)),
l AS (
  SELECT run_name, id, 'beta_lactam' AS list, beta_lactam_genes AS v FROM r
  UNION ALL SELECT run_name, id, 'other', other_ar_genes FROM r
),
items AS (
  SELECT run_name, id, list,
    list_filter(list_transform(string_split(replace(v, '"', ''), ','), lambda x: trim(x)), lambda x: x <> '') AS it
  FROM l WHERE v IS NOT NULL AND v NOT IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A')
),
e AS (SELECT run_name, id, list, unnest(it) AS item, unnest(range(1, len(it) + 1)) AS position FROM items)
SELECT DISTINCT run_name, id, list, CAST(position AS INTEGER) AS position, split_part(item, '_', 1) AS gene_symbol,
  CASE WHEN strpos(item, '_') > 0 THEN substring(item, strpos(item, '_') + 1) END AS allele_tag
FROM e
