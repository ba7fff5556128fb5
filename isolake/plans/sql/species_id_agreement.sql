WITH l AS (
  SELECT wgs_id, species FROM (
    SELECT CASE WHEN starts_with(id, 'CON') THEN split_part(id, '-', 1) ELSE substring(id, 1, 12) END AS wgs_id,
      CASE WHEN species IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN NULL ELSE species END AS species,
      row_number() OVER (PARTITION BY CASE WHEN starts_with(id, 'CON') THEN split_part(id, '-', 1) ELSE substring(id, 1, 12) END
                         ORDER BY landed_at DESC, run_name DESC, id DESC) AS k
    FROM run_summaries) WHERE k = 1
), t AS (
  SELECT sample, trim(name) AS top FROM (
    SELECT *, row_number() OVER (PARTITION BY sample ORDER BY TRY_CAST(trim(percent) AS DOUBLE) DESC NULLS LAST, line_no) AS k
    FROM taxa_reports WHERE rank_code = 'S') WHERE k = 1
)
SELECT l.wgs_id, l.species, t.top AS kraken2_top_species,
  CASE WHEN l.species IS NOT NULL AND t.top IS NOT NULL AND l.species = t.top THEN 'Matched' ELSE 'Warning: IDs do not match' END AS "check"
FROM l LEFT JOIN t ON t.sample = l.wgs_id
