WITH r AS (
  SELECT *, substring(id, 1, 12) AS wgs_id,
    row_number() OVER (PARTITION BY substring(id, 1, 12) ORDER BY landed_at DESC, run_name DESC, id DESC) AS k
  FROM (SELECT DISTINCT * FROM run_summaries WHERE NOT starts_with(id, 'CON'))
), s AS (SELECT * FROM r WHERE k = 1 AND auto_qc_outcome = 'PASS'),
t AS (SELECT species, mlst_scheme_1,
        CASE WHEN mlst_1 IS NULL OR mlst_1 IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A', '-') THEN 'none' ELSE mlst_1 END AS st FROM s)
SELECT species, mlst_scheme_1, st, count(*) AS n_samples FROM t GROUP BY ALL
