WITH h AS (
  SELECT sample, reference, distance, coalesce(distance <= 0.5 AND p_value <= 0, false) AS q
  FROM ref_hits WHERE tool = 'sketch'
), a AS (SELECT sample, bool_or(q) AS any_q FROM h GROUP BY sample),
r AS (
  SELECT h.*, row_number() OVER (PARTITION BY h.sample ORDER BY distance ASC NULLS LAST, reference) AS k
  FROM h JOIN a USING (sample) WHERE h.q OR NOT a.any_q
)
SELECT sample,
  CASE WHEN bool_or(contains(reference, 'Salmonella')) THEN 'found' ELSE 'not' END AS salmonella,
  CASE WHEN bool_or(contains(reference, 'Escherichia') OR contains(reference, 'Shigella')) THEN 'found' ELSE 'not' END AS ecoli_shigella,
  CASE WHEN bool_or(contains(reference, 'Klebsiella') OR contains(reference, 'Enterobacter') OR contains(reference, 'Serratia')) THEN 'found' ELSE 'not' END AS kleb_group
FROM r WHERE k <= 10 GROUP BY sample
