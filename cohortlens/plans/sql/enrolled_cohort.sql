-- params: scoring
WITH {cohort}
SELECT sa_scholar_id, scholar_grade FROM cohort
