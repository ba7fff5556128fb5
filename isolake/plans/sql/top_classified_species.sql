WITH r AS (
  SELECT sample, trim(name) AS name, TRY_CAST(trim(percent) AS DOUBLE) AS pct, direct_reads,
    row_number() OVER (PARTITION BY sample ORDER BY TRY_CAST(trim(percent) AS DOUBLE) DESC NULLS LAST, line_no) AS k
  FROM taxa_reports WHERE rank_code = 'S'
)
SELECT sample, name AS kraken2_top_species, pct AS kraken2_percent, direct_reads AS kraken2_reads FROM r WHERE k = 1
