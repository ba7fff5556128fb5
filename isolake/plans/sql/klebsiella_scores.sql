WITH r AS (
  SELECT sample, string_split(arg_min(line, line_no), chr(9)) AS h, string_split(arg_max(line, line_no), chr(9)) AS v, count(*) AS n
  FROM tool_reports WHERE tool = 'klebsiella' GROUP BY sample
)
SELECT sample,
  coalesce(nullif(CASE WHEN n > 1 AND list_position(h, 'virulence_score') > 0 THEN v[list_position(h, 'virulence_score')] END, ''), 'NA') AS virulence_score,
  coalesce(nullif(CASE WHEN n > 1 AND list_position(h, 'ST') > 0 THEN v[list_position(h, 'ST')] END, ''), 'NA') AS sequence_type
FROM r
