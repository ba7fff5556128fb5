WITH p AS (
  SELECT DISTINCT id, list_filter(regexp_split_to_array(id, '[-_]'), lambda x: x <> '') AS parts FROM run_summaries
)
SELECT id,
       CASE WHEN len(parts) >= 5 THEN parts[1] || '-' || parts[2] WHEN len(parts) = 4 THEN parts[1] ELSE id END AS sample_id,
       CAST(len(parts) AS INTEGER) AS n_parts
FROM p
