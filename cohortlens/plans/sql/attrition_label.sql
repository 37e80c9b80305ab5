-- params: training
WITH {cohort}
SELECT sa_scholar_id, scholar_grade, last_sa_day, end_date, attrited FROM labelled
