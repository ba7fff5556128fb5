SELECT DISTINCT path, run_name, regexp_extract(path, '[^/]*$', 0) AS file_name
FROM read_files
WHERE starts_with(regexp_extract(path, '[^/]*$', 0), '20') AND ends_with(regexp_extract(path, '[^/]*$', 0), '.fastq.gz')
