WITH versions AS (
    SELECT *, CAST(loaded_at AS DATE) AS load_date,
        ROW(attendance_status, excused, ell_status, sped_status, frpl_status, school_yr) AS content,
        row_number() OVER (
            PARTITION BY sa_scholar_id, date_key, scholar_grade, school_cd, CAST(loaded_at AS DATE)
            ORDER BY loaded_at DESC, attendance_status NULLS LAST, excused NULLS LAST, ell_status NULLS LAST,
                sped_status NULLS LAST, frpl_status NULLS LAST, school_yr NULLS LAST) AS place
    FROM daily_status
),
held AS (
    SELECT load_date, content, LAG(content) OVER k AS content_before, row_number() OVER k AS night
    FROM versions WHERE place = 1
    WINDOW k AS (PARTITION BY sa_scholar_id, date_key, scholar_grade, school_cd ORDER BY load_date)
),
changes AS (
    SELECT load_date, COUNT(*) FILTER (WHERE night = 1) AS new_keys,
        COUNT(*) FILTER (WHERE night > 1 AND content IS DISTINCT FROM content_before) AS changed_keys
    FROM held GROUP BY 1
),
loads AS (
    SELECT load_date, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE date_key < load_date) AS late_rows FROM versions GROUP BY 1
)
SELECT load_date, row_count, late_rows, new_keys, changed_keys, CAST(SUM(new_keys) OVER (ORDER BY load_date) AS BIGINT) AS table_rows
FROM loads JOIN changes USING (load_date)
