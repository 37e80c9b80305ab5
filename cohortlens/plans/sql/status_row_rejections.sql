-- params: scoring
SELECT reason, COUNT(*) AS row_count FROM (
    SELECT CASE
        WHEN sa_scholar_id IS NULL THEN 'null_id'
        WHEN date_key IS NULL THEN 'null_date'
        WHEN scholar_grade IS NULL OR scholar_grade NOT IN ('K','1','2','3','4','5','6','7','8','9','10','11','12') THEN 'unknown_grade'
        WHEN attendance_status IS NULL OR attendance_status NOT IN ('P', 'T', 'A', 'N/A') THEN 'bad_status'
        WHEN attendance_status = 'A' AND (excused IS NULL OR excused NOT IN ('True', 'False')) THEN 'bad_excused'
        ELSE 'accepted' END AS reason
    FROM daily_status
) GROUP BY reason
