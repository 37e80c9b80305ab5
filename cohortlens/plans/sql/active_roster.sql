-- params: scoring
SELECT d.sa_scholar_id,
    CASE WHEN d.scholar_grade = 'K' THEN '0' ELSE d.scholar_grade END AS scholar_grade,
    d.school_cd, p.last_sa_day
FROM daily_status d JOIN profiles p ON d.sa_scholar_id = p.sa_scholar_id
WHERE d.date_key = DATE '{as_of}' AND p.ispreregistered = 'No'
  AND (p.last_sa_day IS NULL OR p.last_sa_day > DATE '{as_of}')
