-- params: scoring
WITH {cohort}
SELECT sa_scholar_id, commute_time FROM commute_rec
