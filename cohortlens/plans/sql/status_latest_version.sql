-- params: scoring
SELECT sa_scholar_id, date_key, scholar_grade, school_cd, ell_status, sped_status, frpl_status, school_yr,
    attendance_status, excused, loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY sa_scholar_id, date_key, scholar_grade, school_cd
        ORDER BY loaded_at DESC NULLS LAST, attendance_status ASC NULLS LAST, excused ASC NULLS LAST,
            ell_status ASC NULLS LAST, sped_status ASC NULLS LAST, frpl_status ASC NULLS LAST, school_yr ASC NULLS LAST) AS rn
    FROM daily_status
) WHERE rn = 1
