-- params: scoring
SELECT sa_scholar_id, school_yr,
    CAST(SUM(CASE WHEN attendance_status = 'P' THEN 1 ELSE 0 END) AS BIGINT) AS present_days,
    CAST(SUM(CASE WHEN attendance_status = 'T' THEN 1 ELSE 0 END) AS BIGINT) AS tardy_days,
    CAST(SUM(CASE WHEN attendance_status = 'A' AND excused = 'False' THEN 1 ELSE 0 END) AS BIGINT) AS absent_days,
    CAST(SUM(CASE WHEN attendance_status = 'A' AND excused = 'True' THEN 1 ELSE 0 END) AS BIGINT) AS excused_absent_days,
    CAST(SUM(CASE WHEN attendance_status IN ('P', 'T') OR (attendance_status = 'A' AND excused IN ('True', 'False'))
        THEN 1 ELSE 0 END) AS BIGINT) AS total_days
FROM daily_status GROUP BY sa_scholar_id, school_yr
