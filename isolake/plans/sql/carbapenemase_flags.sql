WITH r AS (
  SELECT DISTINCT run_name, id,
    CASE WHEN beta_lactam_genes IS NULL OR beta_lactam_genes IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan', 'NULL', '#N/A')
         THEN 'Not detected' ELSE beta_lactam_genes END AS bl
  FROM (SELECT * FROM run_summaries QUALIFY row_number() OVER (PARTITION BY run_name, id ORDER BY landed_at DESC) = 1)
), s AS (
  SELECT run_name, id, list_transform(string_split(replace(bl, '"', ''), ','), lambda x: split_part(x, '_', 1)) AS syms FROM r
)
SELECT run_name, id,
  CASE WHEN len(list_filter(syms, lambda x: starts_with(x, 'blaKPC'))) > 0 THEN 'DETECTED' ELSE 'NOT_DETECTED' END AS blaKPC,
  CASE WHEN len(list_filter(syms, lambda x: starts_with(x, 'blaNDM'))) > 0 THEN 'DETECTED' ELSE 'NOT_DETECTED' END AS blaNDM,
  CASE WHEN len(list_filter(syms, lambda x: starts_with(x, 'blaVIM'))) > 0 THEN 'DETECTED' ELSE 'NOT_DETECTED' END AS blaVIM,
  CASE WHEN len(list_filter(syms, lambda x: starts_with(x, 'blaIMP'))) > 0 THEN 'DETECTED' ELSE 'NOT_DETECTED' END AS blaIMP
FROM s
