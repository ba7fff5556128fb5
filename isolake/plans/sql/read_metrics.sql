WITH r AS (
  SELECT CASE WHEN starts_with(id, 'CON') THEN split_part(id, '-', 1) ELSE substring(id, 1, 12) END AS wgs_id,
    species, TRY_CAST(genome_length AS BIGINT) AS gl,
    row_number() OVER (PARTITION BY CASE WHEN starts_with(id, 'CON') THEN split_part(id, '-', 1) ELSE substring(id, 1, 12) END
                       ORDER BY landed_at DESC, run_name DESC, id DESC) AS k
  FROM run_summaries
), g AS (
  SELECT r.wgs_id AS sample, coalesce(s.median_genome_size, r.gl) AS genome_length
  FROM r LEFT JOIN genome_sizes s ON s.organism = r.species WHERE r.k = 1
), q AS (
  SELECT sample, CAST(length(seq) AS BIGINT) AS n, CAST(length(qual) AS BIGINT) AS qn,
    coalesce(list_sum(list_transform(string_split(qual, ''), lambda c: ascii(c) - 33)), 0) AS qs
  FROM seq_reads
), m AS (
  SELECT sample, count(*) AS n_reads, avg(n) AS mean_length,
    CASE WHEN sum(qn) > 0 THEN sum(qs) / sum(qn) END AS mean_quality, CAST(sum(n) AS BIGINT) AS total_bases
  FROM q GROUP BY sample
)
SELECT m.sample, n_reads, mean_length, mean_quality, total_bases, g.genome_length,
  CASE WHEN g.genome_length <> 0 THEN total_bases / g.genome_length END AS coverage
FROM m LEFT JOIN g USING (sample)
