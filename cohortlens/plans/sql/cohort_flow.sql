-- params: scoring
WITH this_year AS (
    SELECT DISTINCT d.sa_scholar_id, CASE WHEN d.scholar_grade = 'K' THEN '0' ELSE d.scholar_grade END AS scholar_grade
    FROM daily_status d JOIN profiles p ON p.sa_scholar_id = d.sa_scholar_id
    WHERE d.date_key = DATE '2023-11-15' AND p.ispreregistered = 'No' AND (p.last_sa_day IS NULL OR p.last_sa_day > DATE '2023-11-15')
),
last_year AS (
    SELECT DISTINCT d.sa_scholar_id
    FROM daily_status d JOIN profiles p ON p.sa_scholar_id = d.sa_scholar_id
    WHERE d.date_key = DATE '2022-11-15' AND p.ispreregistered = 'No' AND (p.last_sa_day IS NULL OR p.last_sa_day > DATE '2022-11-15')
)
SELECT scholar_grade, COUNT(*) AS students,
    CAST(SUM(CASE WHEN sa_scholar_id IN (SELECT sa_scholar_id FROM last_year) THEN 1 ELSE 0 END) AS BIGINT) AS from_last_year,
    COUNT(*) - CAST(SUM(CASE WHEN sa_scholar_id IN (SELECT sa_scholar_id FROM last_year) THEN 1 ELSE 0 END) AS BIGINT) AS new_to_cohort
FROM this_year GROUP BY scholar_grade
