WITH r AS (
  SELECT *, string_split(line, chr(9)) AS f, line_no = min(line_no) OVER (PARTITION BY sample, tool) AS head FROM tool_reports
), s AS (
  SELECT sample, arg_max(f, line_no) FILTER (WHERE NOT head) AS f,
    CASE WHEN bool_or(contains(line, 'Enteritidis')) THEN CASE WHEN bool_or(contains(line, 'Detected Sdf')) THEN ' (Sdf+)' ELSE ' (Sdf-)' END ELSE '' END AS sdf
  FROM r WHERE tool = 'serotype' GROUP BY sample
), a AS (
  SELECT sample, string_agg(DISTINCT f[3], ',' ORDER BY f[3]) FILTER (WHERE f[3] LIKE 'O%') AS o, string_agg(DISTINCT f[3], ',' ORDER BY f[3]) FILTER (WHERE f[3] LIKE 'H%') AS h
  FROM r WHERE tool = 'antigen' GROUP BY sample
), g AS (
  SELECT sample, string_agg(coalesce(f[2], ''), ',' ORDER BY line_no) FILTER (WHERE NOT contains(line, 'prediction')) AS p FROM r WHERE tool = 'shigella' GROUP BY sample
), l AS (
  SELECT sample, arg_min(line, line_no) AS l FROM r WHERE tool = 'shigella_log' AND regexp_matches(lower(line), 'lac|cad') GROUP BY sample
), k AS (
  SELECT sample, arg_min(f, line_no) AS names, arg_max(f, line_no) FILTER (WHERE NOT head) AS f FROM r WHERE tool = 'klebsiella' GROUP BY sample
)
SELECT sample,
  CASE WHEN s.sample IS NOT NULL THEN coalesce(nullif(s.f[8], ''), 'NA') END AS serotype_profile,
  CASE WHEN s.sample IS NOT NULL THEN coalesce(nullif(coalesce(s.f[9], '') || sdf, ''), 'NA') END AS serotype,
  CASE WHEN s.sample IS NOT NULL THEN coalesce(nullif(s.f[10], ''), 'NA') END AS contamination,
  CASE WHEN a.sample IS NOT NULL THEN coalesce(o, 'none') END AS o_group, CASE WHEN a.sample IS NOT NULL THEN coalesce(h, 'none') END AS h_group,
  CASE WHEN g.sample IS NOT NULL THEN coalesce(nullif(p, ''), 'none') END AS predictions, CASE WHEN g.sample IS NOT NULL THEN coalesce(l, 'none') END AS lac_cad,
  CASE WHEN k.sample IS NOT NULL THEN coalesce(nullif(k.f[list_position(names, 'virulence_score')], ''), 'NA') END AS virulence_score,
  CASE WHEN k.sample IS NOT NULL THEN coalesce(nullif(k.f[list_position(names, 'ST')], ''), 'NA') END AS sequence_type
FROM (SELECT DISTINCT sample FROM r WHERE tool IN ('serotype', 'antigen', 'shigella', 'klebsiella'))
LEFT JOIN s USING (sample) LEFT JOIN a USING (sample) LEFT JOIN g USING (sample) LEFT JOIN l USING (sample) LEFT JOIN k USING (sample)
