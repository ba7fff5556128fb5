WITH c AS (
  SELECT sample, length(seq) AS len,
    length(seq) - length(regexp_replace(seq, '[GCgc]', '', 'g')) AS gc,
    length(seq) - length(regexp_replace(seq, '[ACGTacgt]', '', 'g')) AS acgt
  FROM contigs WHERE length(seq) >= 500
), r AS (
  SELECT *, sum(len) OVER (PARTITION BY sample ORDER BY len DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         sum(len) OVER (PARTITION BY sample) AS total
  FROM c
)
SELECT sample, count(*) AS n_contigs, max(total) AS total_length, max(len) AS largest,
  max(len) FILTER (WHERE run * 2 >= total) AS n50, 100.0 * sum(gc) / sum(acgt) AS gc_pct
FROM r GROUP BY sample
