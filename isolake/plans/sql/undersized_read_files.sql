SELECT path, run_name, length FROM read_files
WHERE regexp_matches(regexp_extract(path, '[^/]*$', 0), '\.(fastq|fastq\.gz|fq|fq\.gz)$') AND length < 1000000
