-- params: scoring
WITH {cohort}
SELECT sa_scholar_id, last_sa_day FROM ex
