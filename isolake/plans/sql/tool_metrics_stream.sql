SELECT sample,
  CAST(regexp_extract(arg_min(line, line_no) FILTER (WHERE tool = 'reads_1' AND regexp_full_match(line, 'Total Sequences[: \t]+[-+]?[0-9]+')), '[: \t]([-+.0-9eE]+)$', 1) AS BIGINT) AS reads_1,
  CAST(regexp_extract(arg_min(line, line_no) FILTER (WHERE tool = 'reads_2' AND regexp_full_match(line, 'Total Sequences[: \t]+[-+]?[0-9]+')), '[: \t]([-+.0-9eE]+)$', 1) AS BIGINT) AS reads_2,
  CAST(regexp_extract(arg_min(line, line_no) FILTER (WHERE tool = 'sketch' AND regexp_full_match(line, 'Estimated genome size[: \t]+[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')), '[: \t]([-+.0-9eE]+)$', 1) AS DOUBLE) AS genome_size,
  CAST(regexp_extract(arg_min(line, line_no) FILTER (WHERE tool = 'sketch' AND regexp_full_match(line, 'Estimated coverage[: \t]+[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')), '[: \t]([-+.0-9eE]+)$', 1) AS DOUBLE) AS coverage,
  CAST(regexp_extract(arg_min(line, line_no) FILTER (WHERE tool = 'assembly' AND regexp_full_match(line, '# contigs[: \t]+[-+]?[0-9]+')), '[: \t]([-+.0-9eE]+)$', 1) AS BIGINT) AS n_contigs,
  CAST(regexp_extract(arg_min(line, line_no) FILTER (WHERE tool = 'assembly' AND regexp_full_match(line, 'Total length[: \t]+[-+]?[0-9]+')), '[: \t]([-+.0-9eE]+)$', 1) AS BIGINT) AS total_length,
  CAST(regexp_extract(arg_min(line, line_no) FILTER (WHERE tool = 'assembly' AND regexp_full_match(line, 'N50[: \t]+[-+]?[0-9]+')), '[: \t]([-+.0-9eE]+)$', 1) AS BIGINT) AS n50,
  CAST(regexp_extract(arg_min(line, line_no) FILTER (WHERE tool = 'assembly' AND regexp_full_match(line, 'GC \(%\)[: \t]+[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')), '[: \t]([-+.0-9eE]+)$', 1) AS DOUBLE) AS gc_pct,
  'ST' || arg_min(string_split(line, chr(9))[3], line_no) FILTER (WHERE tool = 'mlst') AS sequence_type
FROM tool_reports WHERE tool IN ('reads_1', 'reads_2', 'sketch', 'assembly', 'mlst') GROUP BY sample
