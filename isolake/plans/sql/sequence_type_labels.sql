WITH r AS (
  SELECT DISTINCT run_name, id,
    CASE WHEN mlst_1 IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A') THEN NULL ELSE mlst_1 END AS mlst_1
  FROM (SELECT * FROM run_summaries QUALIFY row_number() OVER (PARTITION BY run_name, id ORDER BY landed_at DESC) = 1)
)
SELECT run_name, id, mlst_1,
  CASE WHEN starts_with(mlst_1, 'ST') THEN mlst_1 WHEN regexp_full_match(mlst_1, '[0-9]+') THEN 'ST' || mlst_1 END AS st_label
FROM r
