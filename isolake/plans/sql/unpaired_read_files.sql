WITH f AS (
  SELECT path, run_name, regexp_extract(path, '[^/]*$', 0) AS n FROM read_files
  WHERE length >= 1000000 AND regexp_matches(regexp_extract(path, '[^/]*$', 0), '\.(fastq|fastq\.gz|fq|fq\.gz)$')
), m AS (
  SELECT path, run_name,
    CASE WHEN regexp_matches(n, '_R[12]') THEN regexp_extract(n, '^(.*)_R([12])', 1)
         WHEN regexp_matches(n, '_[12]') THEN regexp_extract(n, '^(.*)_([12])', 1)
         ELSE regexp_replace(n, '\.(fastq|fastq\.gz|fq|fq\.gz)$', '') END AS stem,
    CAST(CASE WHEN regexp_matches(n, '_R[12]') THEN regexp_extract(n, '^(.*)_R([12])', 2) ELSE NULLIF(regexp_extract(n, '^(.*)_([12])', 2), '') END AS INTEGER) AS mate
  FROM f
), s AS (SELECT path, run_name, mate, regexp_replace(stem, '_S[0-9]+_L[0-9]+', '', 'g') AS sample FROM m),
bad AS (
  SELECT run_name, sample FROM s GROUP BY run_name, sample
  HAVING NOT (count(*) FILTER (WHERE mate = 1) = 1 AND count(*) FILTER (WHERE mate = 2) = 1)
)
SELECT s.run_name, s.sample, s.path, s.mate FROM s JOIN bad ON s.run_name = bad.run_name AND s.sample = bad.sample
