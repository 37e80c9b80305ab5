WITH years AS (
    SELECT school_year, MIN(start_date) AS first_day, MAX(end_date) AS last_day FROM school_calendar GROUP BY 1
),
loads AS (
    SELECT sa_scholar_id, school_year, date_key, loaded_at, BOOL_OR(attendance_status = 'A' AND excused = 'False') AS absent
    FROM daily_status JOIN years ON date_key BETWEEN first_day AND last_day GROUP BY ALL
),
absences AS (
    SELECT * FROM (
        SELECT *, LEAD(loaded_at) OVER (PARTITION BY sa_scholar_id, school_year, date_key ORDER BY loaded_at) AS replaced_at FROM loads
    ) WHERE absent
),
moments AS (
    SELECT m.sa_scholar_id, m.school_year, m.loaded_at AS alerted_at, MAX(a.date_key) AS latest_absence
    FROM (SELECT DISTINCT sa_scholar_id, school_year, loaded_at FROM absences) m JOIN absences a
        ON a.sa_scholar_id = m.sa_scholar_id AND a.school_year = m.school_year
        AND a.loaded_at <= m.loaded_at AND (a.replaced_at IS NULL OR a.replaced_at > m.loaded_at)
    GROUP BY 1, 2, 3 HAVING COUNT(*) >= 10
)
SELECT sa_scholar_id, school_year, MIN(alerted_at) AS alerted_at, ARG_MIN(latest_absence, alerted_at) AS latest_absence
FROM moments GROUP BY 1, 2
