-- params: scoring
SELECT sa_scholar_id, date_key, COUNT(*) AS row_count,
    COUNT(DISTINCT attendance_status) + MAX(CASE WHEN attendance_status IS NULL THEN 1 ELSE 0 END) AS distinct_statuses,
    COUNT(DISTINCT scholar_grade) + MAX(CASE WHEN scholar_grade IS NULL THEN 1 ELSE 0 END) AS distinct_grades,
    COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM daily_status x
        WHERE x.sa_scholar_id IS NOT DISTINCT FROM d.sa_scholar_id AND x.date_key IS NOT DISTINCT FROM d.date_key)) AS exact_repeats
FROM daily_status d GROUP BY sa_scholar_id, date_key HAVING COUNT(*) > 1
