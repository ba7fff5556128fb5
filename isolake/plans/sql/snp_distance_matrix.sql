WITH a AS (SELECT cluster, sample, min(aligned) AS aligned FROM core_alignment GROUP BY cluster, sample),
p AS (
  SELECT cluster, sample, generate_subscripts(b, 1) AS position, unnest(b) AS base
  FROM (SELECT cluster, sample, string_split(upper(aligned), '') AS b FROM a)
), c AS (SELECT * FROM p WHERE base IN ('A', 'C', 'G', 'T')),
pairs AS (SELECT x.cluster, x.sample AS sample_a, y.sample AS sample_b FROM a x JOIN a y ON x.cluster = y.cluster AND x.sample < y.sample),
d AS (
  SELECT x.cluster, x.sample AS sample_a, y.sample AS sample_b, count(*) FILTER (WHERE x.base <> y.base) AS snps, count(*) AS compared
  FROM c x JOIN c y ON x.cluster = y.cluster AND x.position = y.position AND x.sample < y.sample
  GROUP BY ALL
)
SELECT pairs.cluster, pairs.sample_a, pairs.sample_b, CAST(coalesce(snps, 0) AS BIGINT) AS snps, CAST(coalesce(compared, 0) AS BIGINT) AS compared
FROM pairs LEFT JOIN d USING (cluster, sample_a, sample_b)
