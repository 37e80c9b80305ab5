-- params: scoring
WITH {cohort},
kept_rows AS (
    SELECT k.sa_scholar_id, k.scholar_grade, k.absent_days, k.excused_absent_days, k.total_days,
        row_number() OVER (PARTITION BY k.sa_scholar_id ORDER BY k.start_date, k.scholar_grade) AS rn
    FROM kept k
),
per_student AS (
    SELECT r.*, s.school_cd FROM kept_rows r JOIN status s ON s.sa_scholar_id = r.sa_scholar_id WHERE r.rn = 1
)
SELECT school_cd AS school_name,
    CAST(SUM(CASE WHEN total_days > 0 THEN 1 ELSE 0 END) AS BIGINT) AS students,
    CAST(SUM(CASE WHEN total_days > 0 AND 10 * (absent_days + excused_absent_days) >= total_days THEN 1 ELSE 0 END) AS BIGINT) AS chronically_absent,
    CASE WHEN SUM(CASE WHEN total_days > 0 THEN 1 ELSE 0 END) > 0
        THEN SUM(CASE WHEN total_days > 0 AND 10 * (absent_days + excused_absent_days) >= total_days THEN 1 ELSE 0 END)
             / SUM(CASE WHEN total_days > 0 THEN 1 ELSE 0 END) END AS chronic_share
FROM per_student GROUP BY school_cd
