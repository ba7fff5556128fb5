SELECT sample, contig_id, CAST(length(seq) AS BIGINT) AS length,
  TRY_CAST(NULLIF(regexp_extract(contig_id, '_cov_([0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?)', 1), '') AS DOUBLE) AS cov,
  length(seq) >= 500 AS kept,
  CAST(length(seq) - length(replace(replace(seq, 'N', ''), 'n', '')) AS BIGINT) AS n_count
FROM contigs
