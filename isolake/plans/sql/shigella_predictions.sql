WITH p AS (
  SELECT sample, string_agg(coalesce(string_split(line, chr(9))[2], ''), ',' ORDER BY line_no) FILTER (WHERE NOT contains(line, 'prediction')) AS v
  FROM tool_reports WHERE tool = 'shigella' GROUP BY sample
), l AS (
  SELECT sample, arg_min(line, line_no) AS v FROM tool_reports
  WHERE tool = 'shigella_log' AND (contains(lower(line), 'lac') OR contains(lower(line), 'cad')) GROUP BY sample
)
SELECT p.sample, coalesce(nullif(p.v, ''), 'none') AS predictions, coalesce(l.v, 'none') AS lac_cad FROM p LEFT JOIN l USING (sample)
