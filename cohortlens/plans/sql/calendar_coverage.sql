-- Countable status rows per school year and school against the grade windows of the calendar.
WITH windows AS (
    SELECT school_year, scholar_grade, MIN(start_date) AS start_date, MAX(end_date) AS end_date
    FROM school_calendar GROUP BY 1, 2
),
rows AS (
    SELECT d.school_yr, d.school_cd, d.date_key, w.start_date, w.end_date
    FROM daily_status d
    LEFT JOIN windows w ON w.school_year = d.school_yr
        AND w.scholar_grade = CASE WHEN d.scholar_grade = 'K' THEN '0' ELSE d.scholar_grade END
    WHERE d.attendance_status IS NOT NULL AND d.attendance_status <> 'N/A'
),
agg AS (
    SELECT school_yr, school_cd, COUNT(*) AS status_rows,
        CAST(SUM(CASE WHEN start_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS no_calendar_rows,
        CAST(SUM(CASE WHEN date_key < start_date THEN 1 ELSE 0 END) AS BIGINT) AS before_start_rows,
        CAST(SUM(CASE WHEN date_key > end_date THEN 1 ELSE 0 END) AS BIGINT) AS after_end_rows,
        MIN(date_key) AS first_day, MAX(date_key) AS last_day
    FROM rows GROUP BY 1, 2
)
SELECT school_yr, school_cd, status_rows, no_calendar_rows, before_start_rows, after_end_rows,
    no_calendar_rows + before_start_rows + after_end_rows AS outside_rows, first_day, last_day
FROM agg
