WITH n AS (
  SELECT sample, lower(split_part(mash_organism, ' ', 1)) AS g, lower(split_part(mash_organism, ' ', 2)) AS s,
    split_part(mash_organism, ' ', 1) AS genus, split_part(mash_organism, ' ', 2) AS species
  FROM (
    SELECT sample, arg_min(CASE WHEN len(string_split(reference, '_')) >= 3
                               THEN split_part(reference, '_', 2) || ' ' || split_part(reference, '_', 3) ELSE 'missing' END,
                           (NOT q, distance IS NULL, distance, reference)) AS mash_organism
    FROM (SELECT *, coalesce(distance <= 0.5 AND p_value <= 0, false) AS q FROM ref_hits WHERE tool = 'sketch')
    GROUP BY sample
  )
), o AS (
  SELECT ['Acinetobacter_baumannii', 'Campylobacter', 'Enterococcus_faecalis', 'Enterococcus_faecium', 'Escherichia:Shigella',
          'Klebsiella', 'Salmonella', 'Staphylococcus_aureus', 'Staphylococcus_pseudintermedius', 'Streptococcus_agalactiae',
          'Streptococcus_pneumoniae', 'Streptococcus_pyogenes', 'Vibrio_cholerae'] AS opts
)
SELECT sample, genus, species,
  coalesce(
    CASE WHEN g <> '' AND s <> '' THEN list_filter(opts, lambda x: contains(lower(x), g) AND contains(lower(x), s))[1] END,
    CASE WHEN g <> '' THEN split_part(list_filter(opts, lambda x: contains(lower(x), g))[1], ':', 1) END
  ) AS organism_option
FROM n, o
