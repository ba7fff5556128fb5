WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY sample ORDER BY ani DESC NULLS LAST, matched_frags DESC NULLS LAST, reference) AS k
  FROM ref_hits WHERE tool = 'ani'
)
SELECT sample, reference AS ani_reference, CAST(ani AS DOUBLE) AS ani_score,
  CASE WHEN total_frags <> 0 THEN 100.0 * matched_frags / total_frags END AS ani_pct_aligned
FROM r WHERE k = 1
