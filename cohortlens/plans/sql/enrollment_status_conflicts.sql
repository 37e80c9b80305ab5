-- params: scoring
SELECT sa_scholar_id, school_yr, date_key, COUNT(DISTINCT new_v_returning) AS statuses, COUNT(*) AS row_count
FROM enrollments GROUP BY sa_scholar_id, school_yr, date_key
HAVING COUNT(DISTINCT new_v_returning) >= 2
