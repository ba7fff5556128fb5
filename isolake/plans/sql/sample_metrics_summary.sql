WITH u AS (
  SELECT sample FROM seq_reads UNION SELECT sample FROM contigs UNION SELECT sample FROM ref_hits
  UNION SELECT sample FROM taxa_reports UNION SELECT sample FROM gene_hits
), rc AS (
  SELECT sample, count(*) FILTER (WHERE mate = 1) AS reads_1, count(*) FILTER (WHERE mate = 2) AS reads_2 FROM seq_reads GROUP BY sample
), c AS (
  SELECT sample, length(seq) AS len,
    length(seq) - length(regexp_replace(seq, '[GCgc]', '', 'g')) AS gc,
    length(seq) - length(regexp_replace(seq, '[ACGTacgt]', '', 'g')) AS acgt
  FROM contigs WHERE length(seq) >= 500
), cr AS (
  SELECT *, sum(len) OVER (PARTITION BY sample ORDER BY len DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         sum(len) OVER (PARTITION BY sample) AS total
  FROM c
), asm AS (
  SELECT sample, count(*) AS n_contigs, max(total) AS total_length,
    max(len) FILTER (WHERE run * 2 >= total) AS n50, 100.0 * sum(gc) / sum(acgt) AS gc_pct
  FROM cr GROUP BY sample
), h AS (
  SELECT sample, reference, distance, p_value, coalesce(distance <= 0.5 AND p_value <= 0, false) AS q
  FROM ref_hits WHERE tool = 'sketch'
), mash AS (
  SELECT sample, arg_min(reference, (NOT q, distance IS NULL, distance, reference)) AS mash_reference,
    arg_min(distance, (NOT q, distance IS NULL, distance, reference)) AS mash_distance
  FROM h GROUP BY sample
), ani AS (
  SELECT sample, reference AS ani_reference, CAST(ani AS DOUBLE) AS ani_score,
    CASE WHEN total_frags <> 0 THEN 100.0 * matched_frags / total_frags END AS ani_pct_aligned
  FROM (SELECT *, row_number() OVER (PARTITION BY sample ORDER BY ani DESC NULLS LAST, matched_frags DESC NULLS LAST, reference) AS k
        FROM ref_hits WHERE tool = 'ani')
  WHERE k = 1
), kr AS (
  SELECT sample, name AS kraken2_top_species, pct AS kraken2_percent FROM (
    SELECT sample, trim(name) AS name, TRY_CAST(trim(percent) AS DOUBLE) AS pct,
      row_number() OVER (PARTITION BY sample ORDER BY TRY_CAST(trim(percent) AS DOUBLE) DESC NULLS LAST, line_no) AS k
    FROM taxa_reports WHERE rank_code = 'S')
  WHERE k = 1
), gl AS (
  SELECT sample, string_agg(DISTINCT g, ',' ORDER BY g) AS amr_genes,
    coalesce(string_agg(DISTINCT g, ',' ORDER BY g) FILTER (WHERE element_type = 'VIRULENCE'), 'none') AS virulence_genes
  FROM (SELECT DISTINCT sample, trim(gene_symbol) AS g, element_type FROM gene_hits) GROUP BY sample
), rs AS (
  SELECT CASE WHEN starts_with(id, 'CON') THEN split_part(id, '-', 1) ELSE substring(id, 1, 12) END AS wgs_id,
    species, TRY_CAST(genome_length AS BIGINT) AS gl,
    row_number() OVER (PARTITION BY CASE WHEN starts_with(id, 'CON') THEN split_part(id, '-', 1) ELSE substring(id, 1, 12) END
                       ORDER BY landed_at DESC, run_name DESC, id DESC) AS k
  FROM run_summaries
), ref AS (
  SELECT rs.wgs_id AS sample, coalesce(g.median_genome_size, rs.gl) AS ref_genome_length
  FROM rs LEFT JOIN genome_sizes g ON g.organism = rs.species WHERE rs.k = 1
)
SELECT u.sample, coalesce(reads_1, 0) AS reads_1, coalesce(reads_2, 0) AS reads_2, n_contigs, total_length, n50, gc_pct,
  coalesce(mash_reference, 'missing') AS mash_reference, mash_distance,
  coalesce(CASE WHEN len(string_split(mash_reference, '_')) >= 3
                THEN split_part(mash_reference, '_', 2) || ' ' || split_part(mash_reference, '_', 3) ELSE 'missing' END, 'missing') AS mash_organism,
  coalesce(ani_reference, 'not identified') AS ani_reference, CASE WHEN ani.sample IS NULL THEN 0 ELSE ani_score END AS ani_score,
  CASE WHEN ani.sample IS NULL THEN 0 ELSE ani_pct_aligned END AS ani_pct_aligned, coalesce(kraken2_top_species, 'NA') AS kraken2_top_species,
  CASE WHEN kr.sample IS NULL THEN 0 ELSE kraken2_percent END AS kraken2_percent, coalesce(amr_genes, 'none') AS amr_genes,
  coalesce(virulence_genes, 'none') AS virulence_genes, ref_genome_length
FROM u LEFT JOIN rc USING (sample) LEFT JOIN asm USING (sample) LEFT JOIN mash USING (sample) LEFT JOIN ani USING (sample)
  LEFT JOIN kr USING (sample) LEFT JOIN gl USING (sample) LEFT JOIN ref USING (sample)
