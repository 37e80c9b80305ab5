-- params: scoring
WITH {cohort}
SELECT sa_scholar_id, scholar_grade, total_days, tardy_percent, absent_percent FROM rates
