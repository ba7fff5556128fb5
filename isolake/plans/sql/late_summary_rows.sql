WITH r AS (
  SELECT DISTINCT run_name, id, landed_at, CAST(strptime('20' || split_part(run_name, '_', 2), '%Y%m%d') AS TIMESTAMP) AS rd
  FROM run_summaries
)
SELECT run_name, id, landed_at, CAST(floor(epoch_us(landed_at - rd) / 86400000000.0) AS INTEGER) AS days_late
FROM r WHERE landed_at - rd > INTERVAL 7 DAY
