-- params: scoring
SELECT d.date_key, d.school_cd, COUNT(DISTINCT d.sa_scholar_id) AS students
FROM daily_status d
WHERE EXISTS (SELECT 1 FROM profiles p WHERE p.sa_scholar_id = d.sa_scholar_id AND p.ispreregistered = 'No'
              AND (p.last_sa_day IS NULL OR p.last_sa_day > d.date_key))
GROUP BY d.date_key, d.school_cd
