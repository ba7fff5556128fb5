SELECT sample,
  count(*) FILTER (WHERE feature_type = 'CDS') AS n_cds,
  count(*) FILTER (WHERE feature_type = 'tRNA') AS n_trna,
  count(*) FILTER (WHERE feature_type = 'rRNA') AS n_rrna,
  count(*) FILTER (WHERE feature_type = 'CDS' AND gene IS NOT NULL) AS n_named_cds,
  count(*) FILTER (WHERE feature_type = 'CDS' AND product = 'hypothetical protein') AS n_hypothetical
FROM gene_features GROUP BY sample
