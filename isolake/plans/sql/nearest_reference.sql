WITH h AS (
  SELECT sample, reference, distance, p_value, coalesce(distance <= 0.5 AND p_value <= 0, false) AS q
  FROM ref_hits WHERE tool = 'sketch'
), a AS (SELECT sample, bool_or(q) AS any_q FROM h GROUP BY sample),
r AS (
  SELECT h.*, a.any_q, row_number() OVER (PARTITION BY h.sample ORDER BY distance ASC NULLS LAST, reference) AS k
  FROM h JOIN a USING (sample) WHERE h.q OR NOT a.any_q
)
SELECT sample, reference AS mash_reference, distance AS mash_distance, p_value AS mash_p_value,
  CASE WHEN len(string_split(reference, '_')) >= 3 THEN split_part(reference, '_', 2) || ' ' || split_part(reference, '_', 3) ELSE 'missing' END AS mash_organism,
  NOT any_q AS fallback
FROM r WHERE k = 1
