-- params: scoring
WITH {cohort},
spells AS (
    SELECT d.sa_scholar_id, c.scholar_grade, c.start_date, c.end_date, MIN(d.date_key) AS first_day
    FROM daily_status d JOIN school_calendar c
        ON c.scholar_grade = CASE WHEN d.scholar_grade = 'K' THEN '0' ELSE d.scholar_grade END
        AND d.date_key BETWEEN c.start_date AND c.end_date
    WHERE d.attendance_status <> 'N/A' AND c.school_year = '2022-2023'
    GROUP BY ALL
),
past_exits AS (
    SELECT ioa_student_id, MAX(last_day_at_school) AS last_day FROM exits WHERE school_year = '2022-2023'
    GROUP BY 1 HAVING COUNT(*) = COUNT(last_day_at_school)
),
timed AS (
    SELECT s.scholar_grade, (s.first_day - s.start_date) // 7 AS entry_week,
        CASE WHEN e.last_day >= s.first_day AND e.last_day + CASE WHEN s.scholar_grade = '12' THEN 1 ELSE 0 END < s.end_date
             THEN (e.last_day - s.start_date) // 7 END AS exit_week
    FROM spells s LEFT JOIN past_exits e ON e.ioa_student_id = s.sa_scholar_id
),
weekly AS (
    SELECT scholar_grade, w.week,
        COUNT(CASE WHEN entry_week <= w.week AND (exit_week IS NULL OR exit_week >= w.week) THEN 1 END) AS at_risk,
        COUNT(CASE WHEN exit_week = w.week THEN 1 END) AS departures
    FROM timed, (SELECT UNNEST(RANGE(60)) AS week) w GROUP BY 1, 2
),
months AS (
    SELECT UNNEST([DATE '2023-11-30', DATE '2023-12-31', DATE '2024-01-31', DATE '2024-02-29',
                   DATE '2024-03-31', DATE '2024-04-30', DATE '2024-05-31']) AS month_end
),
chances AS (
    SELECT f.sa_scholar_id, f.school_name, f.attrited AND f.last_sa_day <= m.month_end AS gone, m.month_end,
        COALESCE(PRODUCT(1 - w.departures / w.at_risk), 1) AS chance
    FROM features f CROSS JOIN months m LEFT JOIN weekly w
        ON w.scholar_grade = f.scholar_grade AND w.at_risk > 0
        AND w.week > (DATE '{as_of}' - f.start_date) // 7 AND w.week <= (m.month_end - f.start_date) // 7
    GROUP BY 1, 2, 3, 4
)
SELECT school_name, month_end, COUNT(*) AS students, SUM(chance) AS expected_students,
    COUNT(*) FILTER (WHERE gone IS NOT TRUE) AS actual_students
FROM chances GROUP BY 1, 2
