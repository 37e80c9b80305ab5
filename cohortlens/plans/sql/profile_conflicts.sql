-- params: scoring
SELECT sa_scholar_id, COUNT(*) AS row_count,
    COUNT(DISTINCT gender) + MAX(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) AS distinct_genders,
    COUNT(DISTINCT ispreregistered) + MAX(CASE WHEN ispreregistered IS NULL THEN 1 ELSE 0 END) AS distinct_preregistered,
    COUNT(DISTINCT last_sa_day) + MAX(CASE WHEN last_sa_day IS NULL THEN 1 ELSE 0 END) AS distinct_last_days
FROM profiles p GROUP BY sa_scholar_id
HAVING (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM profiles x WHERE x.sa_scholar_id = p.sa_scholar_id)) >= 2
