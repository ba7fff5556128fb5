SELECT DISTINCT species,
  CASE WHEN species = 'Staphylococcus aureus' THEN 'PRJNA533550'
       WHEN species IN ('Neisseria meningitidis', 'Haemophilus influenzae') THEN 'PRJNA1170207'
       WHEN species = 'Neisseria gonorrhea' THEN 'PRJNA894547'
       ELSE 'PRJNA288601' END AS bioproject_accession
FROM run_summaries
