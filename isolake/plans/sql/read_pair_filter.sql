WITH t AS (
  SELECT sample, run_name, idx, mate,
    CASE WHEN length(regexp_extract(qual, '^[!-4]*', 0)) >= length(qual) THEN 0
         ELSE length(qual) - length(regexp_extract(qual, '^[!-4]*', 0)) - length(regexp_extract(qual, '[!-4]*$', 0)) END AS tl
  FROM seq_reads
), p AS (
  SELECT sample, run_name, idx, min(tl) FILTER (WHERE mate = 1) AS t1, min(tl) FILTER (WHERE mate = 2) AS t2
  FROM t GROUP BY sample, run_name, idx
)
SELECT sample, count(*) AS pairs_total, count(*) FILTER (WHERE t1 >= 50 AND t2 >= 50) AS pairs_kept,
  100.0 * count(*) FILTER (WHERE t1 >= 50 AND t2 >= 50) / count(*) AS percent_kept
FROM p WHERE t1 IS NOT NULL AND t2 IS NOT NULL GROUP BY sample
