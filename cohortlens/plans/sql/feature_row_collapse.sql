-- params: scoring
WITH {cohort}
SELECT sa_scholar_id, n_candidates AS candidates, scholar_grade, CAST(commute AS INTEGER) AS commute, gender_female
FROM candidates WHERE rn = 1 AND n_candidates > 1
