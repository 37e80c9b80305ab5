-- params: training
WITH {cohort}
SELECT sa_scholar_id, scholar_grade, start_date, last_sa_day
FROM labelled WHERE last_sa_day IS NOT NULL AND last_sa_day < start_date + 7
