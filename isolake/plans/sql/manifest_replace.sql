WITH s AS (SELECT sheet_name, max(loaded_at) AS t FROM sample_manifest GROUP BY sheet_name),
w AS (SELECT sheet_name FROM s ORDER BY t DESC, sheet_name DESC LIMIT 1)
SELECT hai_wgs_id, specimen_key, source_site, submitter, sheet_name, loaded_at FROM sample_manifest WHERE sheet_name IN (SELECT sheet_name FROM w)
