WITH f AS (
  SELECT path, run_name, regexp_extract(path, '[^/]*$', 0) AS n FROM read_files
  WHERE length >= 1000000 AND regexp_matches(regexp_extract(path, '[^/]*$', 0), '\.(fastq|fastq\.gz|fq|fq\.gz)$')
), m AS (
  SELECT path, run_name,
    CASE WHEN regexp_matches(n, '_R[12]') THEN regexp_extract(n, '^(.*)_R([12])', 1) ELSE regexp_extract(n, '^(.*)_([12])', 1) END AS stem,
    CAST(CASE WHEN regexp_matches(n, '_R[12]') THEN regexp_extract(n, '^(.*)_R([12])', 2) ELSE NULLIF(regexp_extract(n, '^(.*)_([12])', 2), '') END AS INTEGER) AS mate
  FROM f
), s AS (SELECT path, run_name, mate, regexp_replace(stem, '_S[0-9]+_L[0-9]+', '', 'g') AS sample FROM m WHERE mate IS NOT NULL)
SELECT run_name, sample, max(path) FILTER (WHERE mate = 1) AS fastq_1, max(path) FILTER (WHERE mate = 2) AS fastq_2
FROM s GROUP BY run_name, sample
HAVING count(*) FILTER (WHERE mate = 1) = 1 AND count(*) FILTER (WHERE mate = 2) = 1
