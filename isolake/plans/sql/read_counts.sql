SELECT sample, count(*) FILTER (WHERE mate = 1) AS reads_1, count(*) FILTER (WHERE mate = 2) AS reads_2
FROM seq_reads GROUP BY sample
