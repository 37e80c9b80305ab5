-- params: training
WITH {cohort}
SELECT * FROM features
