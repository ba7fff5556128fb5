WITH g AS (SELECT gene, sample FROM gene_features WHERE feature_type = 'CDS' AND gene IS NOT NULL),
p AS (SELECT gene, count(*) AS n_copies, count(DISTINCT sample) AS n_samples FROM g GROUP BY gene)
SELECT DISTINCT g.gene, g.sample, p.n_copies, p.n_samples FROM g JOIN p USING (gene)
