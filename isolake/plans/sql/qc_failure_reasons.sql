WITH d AS (
  SELECT DISTINCT id, run_name, landed_at, auto_qc_outcome, species, auto_qc_failure_reason,
    CASE WHEN starts_with(id, 'CON') THEN split_part(id, '-', 1) ELSE substring(id, 1, 12) END AS wgs_id
  FROM run_summaries WHERE NOT starts_with(id, 'CON')
), f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wgs_id ORDER BY landed_at DESC, run_name DESC, id DESC) AS k FROM d)
  WHERE k = 1 AND auto_qc_outcome = 'FAIL'
), r AS (
  SELECT species, wgs_id,
    list_filter(list_transform(regexp_split_to_array(
      CASE WHEN auto_qc_failure_reason IS NULL OR auto_qc_failure_reason IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A')
           THEN '' ELSE auto_qc_failure_reason END, '[,;]'), lambda x: trim(x)), lambda x: x <> '') AS items
  FROM f
), per AS (
  SELECT DISTINCT species, wgs_id, unnest(CASE WHEN len(items) > 0 THEN items ELSE ['unspecified'] END) AS reason FROM r
), c AS (SELECT species, reason, count(*) AS n_samples FROM per GROUP BY species, reason),
t AS (SELECT species, count(*) AS n_failed FROM f GROUP BY species)
SELECT c.species, c.reason, c.n_samples, t.n_failed, c.n_samples / t.n_failed AS share
FROM c JOIN t ON c.species IS NOT DISTINCT FROM t.species
