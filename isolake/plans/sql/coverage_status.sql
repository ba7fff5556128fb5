WITH r AS (
  SELECT DISTINCT run_name, id,
    CASE WHEN isnan(TRY_CAST(estimated_coverage AS DOUBLE)) THEN NULL ELSE TRY_CAST(estimated_coverage AS DOUBLE) END AS coverage,
    TRY_CAST(scaffolds_over_500bp AS BIGINT) AS contigs
  FROM (SELECT * FROM run_summaries QUALIFY row_number() OVER (PARTITION BY run_name, id ORDER BY landed_at DESC) = 1)
)
SELECT run_name, id, coverage, contigs,
  CASE WHEN coverage >= 30 THEN 'Complete' ELSE 'Failed_QC' END AS status,
  concat_ws(';', CASE WHEN coverage IS NULL OR coverage < 30 THEN 'Low_Coverage(<30)' END,
                 CASE WHEN contigs >= 200 THEN 'Warining:large_num_contigs(>=200)' END) AS qc_tag
FROM r
