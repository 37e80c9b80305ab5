-- params: scoring
WITH {cohort}
SELECT sa_scholar_id, commute_time, CAST(commute AS INTEGER) AS commute,
    CASE commute WHEN 1 THEN '0-10 min' WHEN 2 THEN '10-20 min' WHEN 3 THEN '20-30 min'
        WHEN 4 THEN '30-40 min' WHEN 5 THEN '40-50 min' WHEN 6 THEN '50-60 min' ELSE '>60 min' END AS commute_label
FROM commute_rec
