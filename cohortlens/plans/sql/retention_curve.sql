-- params: scoring
WITH spells AS (
    SELECT d.sa_scholar_id, c.school_year, c.scholar_grade, c.start_date, c.end_date, MIN(d.date_key) AS first_day
    FROM daily_status d JOIN school_calendar c
        ON c.scholar_grade = CASE WHEN d.scholar_grade = 'K' THEN '0' ELSE d.scholar_grade END
        AND d.date_key BETWEEN c.start_date AND c.end_date
    WHERE d.attendance_status IS NOT NULL AND d.attendance_status <> 'N/A'
    GROUP BY ALL
),
ex AS (
    SELECT ioa_student_id AS sa_scholar_id, school_year, MAX(last_day_at_school) AS last_day
    FROM exits GROUP BY 1, 2 HAVING COUNT(*) = COUNT(last_day_at_school)
),
timed AS (
    SELECT s.*, (s.first_day - s.start_date) // 7 AS entry_week,
        CASE WHEN e.last_day >= s.first_day AND e.last_day + CASE WHEN s.scholar_grade = '12' THEN 1 ELSE 0 END < s.end_date
             THEN (e.last_day - s.start_date) // 7 END AS exit_week
    FROM spells s LEFT JOIN ex e ON e.sa_scholar_id = s.sa_scholar_id AND e.school_year = s.school_year
),
weekly AS (
    SELECT t.school_year, t.scholar_grade, w.week,
        COUNT(CASE WHEN t.entry_week <= w.week AND (t.exit_week IS NULL OR t.exit_week >= w.week) THEN 1 END) AS at_risk,
        COUNT(CASE WHEN t.exit_week = w.week THEN 1 END) AS departures
    FROM timed t, LATERAL (SELECT CAST(UNNEST(RANGE((t.end_date - t.start_date) // 7 + 1)) AS INTEGER) AS week) w
    GROUP BY ALL
)
SELECT school_year, scholar_grade, week, at_risk, departures,
    PRODUCT(CASE WHEN at_risk > 0 THEN 1 - departures / at_risk ELSE 1 END)
        OVER (PARTITION BY school_year, scholar_grade ORDER BY week) AS retention
FROM weekly
