WITH h AS (SELECT DISTINCT sample, trim(gene_symbol) AS g, element_type FROM gene_hits)
SELECT sample,
  string_agg(DISTINCT g, ',' ORDER BY g) AS amr_genes,
  coalesce(string_agg(DISTINCT g, ',' ORDER BY g) FILTER (WHERE element_type = 'VIRULENCE'), 'none') AS virulence_genes
FROM h GROUP BY sample
