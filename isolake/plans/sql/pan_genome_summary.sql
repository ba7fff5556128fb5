WITH n AS (SELECT count(DISTINCT sample) AS n FROM gene_features),
g AS (SELECT gene, count(DISTINCT sample) AS n_samples FROM gene_features WHERE feature_type = 'CDS' AND gene IS NOT NULL GROUP BY gene)
SELECT CASE WHEN n_samples >= ceil(0.99 * n) THEN 'core' WHEN n_samples >= ceil(0.95 * n) THEN 'soft_core'
            WHEN n_samples >= ceil(0.15 * n) THEN 'shell' ELSE 'cloud' END AS category, count(*) AS n_genes
FROM g, n GROUP BY 1
