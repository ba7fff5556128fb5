WITH a AS (SELECT cluster, sample, min(aligned) AS aligned FROM core_alignment GROUP BY cluster, sample),
p AS (
  SELECT cluster, sample, CAST(generate_subscripts(b, 1) AS INTEGER) AS position, unnest(b) AS base
  FROM (SELECT cluster, sample, string_split(upper(aligned), '') AS b FROM a)
)
SELECT cluster, position, CAST(count(DISTINCT base) FILTER (WHERE base IN ('A', 'C', 'G', 'T')) AS INTEGER) AS n_alleles,
  CAST(count(*) FILTER (WHERE base IN ('A', 'C', 'G', 'T')) AS INTEGER) AS n_called
FROM p GROUP BY cluster, position
HAVING count(DISTINCT base) FILTER (WHERE base IN ('A', 'C', 'G', 'T')) >= 2
