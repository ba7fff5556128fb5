WITH n AS (SELECT count(DISTINCT sample) AS n FROM gene_features),
g AS (SELECT gene, count(DISTINCT sample) AS n_samples FROM gene_features WHERE feature_type = 'CDS' AND gene IS NOT NULL GROUP BY gene)
SELECT gene, n_samples, n AS n_total FROM g, n WHERE n_samples >= ceil(0.99 * n)
