-- params: scoring
WITH {cohort}
SELECT sa_scholar_id, total_rep, total_sus FROM inc
