-- params: scoring
WITH eff AS (
    SELECT ioa_student_id, school_year, last_day_at_school FROM (
        SELECT *, row_number() OVER (PARTITION BY ioa_student_id, school_year ORDER BY last_day_at_school DESC NULLS FIRST) AS rn
        FROM exits WHERE school_year IS NOT NULL
    ) WHERE rn = 1
)
SELECT school_year, CAST(date_trunc('month', last_day_at_school) AS DATE) AS exit_month, COUNT(*) AS students
FROM eff GROUP BY 1, 2
