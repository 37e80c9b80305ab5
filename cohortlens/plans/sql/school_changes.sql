-- params: scoring
WITH days AS (
    SELECT * FROM daily_status
    WHERE attendance_status IS NOT NULL AND attendance_status <> 'N/A' AND school_cd IS NOT NULL AND school_yr IS NOT NULL
),
firsts AS (
    SELECT sa_scholar_id, school_yr,
        arg_min(school_cd, (date_key, school_cd)) AS first_school
    FROM days GROUP BY 1, 2
),
lasts AS (
    SELECT sa_scholar_id, school_yr, school_cd AS last_school FROM (
        SELECT *, row_number() OVER (PARTITION BY sa_scholar_id, school_yr ORDER BY date_key DESC, school_cd ASC) AS rn FROM days
    ) WHERE rn = 1
)
SELECT d.sa_scholar_id, d.school_yr, COUNT(DISTINCT d.school_cd) AS schools, f.first_school, l.last_school
FROM days d
JOIN firsts f ON f.sa_scholar_id = d.sa_scholar_id AND f.school_yr = d.school_yr
JOIN lasts l ON l.sa_scholar_id = d.sa_scholar_id AND l.school_yr = d.school_yr
GROUP BY d.sa_scholar_id, d.school_yr, f.first_school, l.last_school
HAVING COUNT(DISTINCT d.school_cd) >= 2
