-- params: scoring
SELECT date_key, school_cd, COUNT(*) AS row_count,
    CAST(SUM(CASE WHEN attendance_status = 'P' THEN 1 ELSE 0 END) AS BIGINT) AS present,
    CAST(SUM(CASE WHEN attendance_status = 'T' THEN 1 ELSE 0 END) AS BIGINT) AS tardy,
    CAST(SUM(CASE WHEN attendance_status = 'A' THEN 1 ELSE 0 END) AS BIGINT) AS absent,
    CAST(SUM(CASE WHEN attendance_status = 'N/A' THEN 1 ELSE 0 END) AS BIGINT) AS not_applicable,
    CAST(SUM(CASE WHEN attendance_status IN ('P', 'T', 'A', 'N/A') THEN 0 ELSE 1 END) AS BIGINT) AS other
FROM daily_status GROUP BY date_key, school_cd
