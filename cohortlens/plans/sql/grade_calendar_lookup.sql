-- params: scoring
WITH {cohort}
SELECT sa_scholar_id, scholar_grade, start_date, end_date FROM pairs
