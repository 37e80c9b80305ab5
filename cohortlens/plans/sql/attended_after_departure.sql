-- params: scoring
WITH years AS (
    SELECT school_year, MIN(start_date) AS first_day, MAX(end_date) AS last_day FROM school_calendar GROUP BY 1
),
departures AS (
    SELECT 'roster' AS source, sa_scholar_id, NULL AS school_year, MAX(last_sa_day) AS departure_day,
        DATE '0001-01-01' AS first_day, DATE '9999-12-31' AS last_day
    FROM profiles GROUP BY sa_scholar_id HAVING COUNT(*) = COUNT(last_sa_day)
    UNION ALL
    SELECT 'exits', e.ioa_student_id, e.school_year, MAX(e.last_day_at_school), y.first_day, y.last_day
    FROM exits e JOIN years y ON y.school_year = e.school_year
    GROUP BY e.ioa_student_id, e.school_year, y.first_day, y.last_day HAVING COUNT(*) = COUNT(e.last_day_at_school)
)
SELECT p.source, p.sa_scholar_id, p.school_year, p.departure_day,
    COUNT(DISTINCT d.date_key) AS attended_days, MAX(d.date_key) AS last_attended_day
FROM departures p JOIN daily_status d ON d.sa_scholar_id = p.sa_scholar_id
WHERE d.attendance_status IN ('P', 'T') AND d.date_key BETWEEN p.first_day AND p.last_day
  AND d.date_key > p.departure_day + CASE WHEN d.scholar_grade = '12' THEN 1 ELSE 0 END
GROUP BY ALL
