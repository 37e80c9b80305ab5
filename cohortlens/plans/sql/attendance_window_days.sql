-- params: scoring
WITH {cohort}
SELECT * FROM win
