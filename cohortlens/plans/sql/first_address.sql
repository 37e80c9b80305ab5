-- params: scoring
WITH {cohort}
SELECT sa_scholar_id, address FROM addr WHERE sa_scholar_id IN (SELECT sa_scholar_id FROM counts2)
