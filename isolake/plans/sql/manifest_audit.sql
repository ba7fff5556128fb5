WITH g AS (SELECT hai_wgs_id, count(*) AS n_rows, count(*) FILTER (WHERE specimen_key IS NULL) AS n_null FROM sample_manifest GROUP BY hai_wgs_id),
k AS (SELECT DISTINCT CASE WHEN starts_with(id, 'CON') THEN split_part(id, '-', 1) ELSE substring(id, 1, 12) END AS k FROM run_summaries),
p AS (
  SELECT hai_wgs_id, n_rows, CASE WHEN n_rows > 1 THEN 'duplicate' WHEN n_null > 0 THEN 'null_key'
                                   WHEN hai_wgs_id NOT IN (SELECT k FROM k) THEN 'unmatched' END AS problem
  FROM g
)
SELECT hai_wgs_id, problem, n_rows FROM p WHERE problem IS NOT NULL
