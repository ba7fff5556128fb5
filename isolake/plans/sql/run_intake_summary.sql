WITH f AS (
  SELECT path, run_name, length, regexp_extract(path, '[^/]*$', 0) AS n FROM read_files
  WHERE regexp_matches(regexp_extract(path, '[^/]*$', 0), '\.(fastq|fastq\.gz|fq|fq\.gz)$')
), k AS (
  SELECT path, run_name,
    CASE WHEN regexp_matches(n, '_R[12]') THEN regexp_extract(n, '^(.*)_R([12])', 1)
         WHEN regexp_matches(n, '_[12]') THEN regexp_extract(n, '^(.*)_([12])', 1)
         ELSE regexp_replace(n, '\.(fastq|fastq\.gz|fq|fq\.gz)$', '') END AS stem,
    CAST(CASE WHEN regexp_matches(n, '_R[12]') THEN regexp_extract(n, '^(.*)_R([12])', 2) ELSE NULLIF(regexp_extract(n, '^(.*)_([12])', 2), '') END AS INTEGER) AS mate
  FROM f WHERE length >= 1000000
), s AS (SELECT path, run_name, mate, regexp_replace(stem, '_S[0-9]+_L[0-9]+', '', 'g') AS sample FROM k),
g AS (
  SELECT run_name, sample, count(*) AS n, count(*) FILTER (WHERE mate = 1) = 1 AND count(*) FILTER (WHERE mate = 2) = 1 AS paired
  FROM s GROUP BY run_name, sample
), runs AS (
  SELECT run_name, count(*) AS n_read_files, sum(length) AS total_bytes, count(*) FILTER (WHERE length < 1000000) AS n_quarantined
  FROM f GROUP BY run_name
)
SELECT runs.run_name, n_read_files, CAST(total_bytes AS BIGINT) AS total_bytes, n_quarantined,
  coalesce((SELECT count(*) FROM g WHERE g.run_name = runs.run_name AND paired), 0) AS n_paired_samples,
  coalesce((SELECT sum(n) FROM g WHERE g.run_name = runs.run_name AND NOT paired), 0) AS n_unpaired_files
FROM runs
