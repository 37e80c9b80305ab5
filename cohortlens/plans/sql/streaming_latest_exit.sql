-- params: scoring
SELECT sa_scholar_id, school_year, last_sa_day FROM (
    SELECT ioa_student_id AS sa_scholar_id, school_year, last_day_at_school AS last_sa_day,
        row_number() OVER (PARTITION BY ioa_student_id, school_year ORDER BY last_day_at_school DESC NULLS FIRST) AS rn
    FROM exits WHERE school_year IS NOT NULL
) WHERE rn = 1
