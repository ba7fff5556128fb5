WITH r AS (
  SELECT sample, line_no, trim(name) AS species, TRY_CAST(trim(percent) AS DOUBLE) AS pct
  FROM taxa_reports WHERE starts_with(rank_code, 'S') AND trim(name) <> 'all'
), b AS (
  SELECT sample, arg_min(species, (pct IS NULL, -pct, line_no)) AS species, arg_min(pct, (pct IS NULL, -pct, line_no)) AS pct
  FROM r GROUP BY sample
)
SELECT sample, CASE WHEN pct > 0 THEN species ELSE 'missing' END AS top_species,
  CASE WHEN pct > 0 THEN pct ELSE 0.0 END AS top_percent
FROM b
