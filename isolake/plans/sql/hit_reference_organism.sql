SELECT DISTINCT reference,
  CASE WHEN len(string_split(reference, '_')) >= 3 THEN split_part(reference, '_', 2) || ' ' || split_part(reference, '_', 3) ELSE 'missing' END AS organism
FROM ref_hits
