-- params: scoring
WITH {cohort},
win_loaded AS (
    SELECT p.sa_scholar_id, d.date_key, d.loaded_at,
        COALESCE(d.attendance_status = 'A' AND d.excused = 'False', false) AS unexcused
    FROM pairs p JOIN {status} d ON d.sa_scholar_id = p.sa_scholar_id
    WHERE d.date_key >= p.start_date AND d.date_key <= LEAST(p.end_date, DATE '{as_of}')
      AND d.attendance_status IS NOT NULL AND d.attendance_status <> 'N/A'
),
days AS (
    SELECT sa_scholar_id, date_key, unexcused FROM (
        SELECT *, row_number() OVER (PARTITION BY sa_scholar_id, date_key
            ORDER BY loaded_at DESC NULLS LAST, unexcused DESC) AS rn
        FROM win_loaded
    ) WHERE rn = 1
),
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY sa_scholar_id ORDER BY date_key) AS day_no,
        row_number() OVER (PARTITION BY sa_scholar_id, unexcused ORDER BY date_key) AS same_no
    FROM days
),
runs AS (
    SELECT sa_scholar_id, day_no - same_no AS island, COUNT(*) AS n, MIN(date_key) AS first_day, MAX(date_key) AS last_day
    FROM numbered WHERE unexcused GROUP BY 1, 2
),
longest AS (
    SELECT sa_scholar_id, n, first_day, last_day FROM (
        SELECT *, row_number() OVER (PARTITION BY sa_scholar_id ORDER BY n DESC, last_day DESC) AS rn FROM runs
    ) WHERE rn = 1
),
totals AS (
    SELECT sa_scholar_id, COUNT(*) AS counted_days,
        CAST(SUM(CASE WHEN unexcused THEN 1 ELSE 0 END) AS BIGINT) AS unexcused_days,
        MAX(date_key) AS last_counted_day
    FROM days GROUP BY 1
)
SELECT t.sa_scholar_id, t.counted_days, t.unexcused_days, t.last_counted_day,
    COALESCE(l.n, 0) AS longest_streak, l.first_day AS longest_streak_start, l.last_day AS longest_streak_end,
    COALESCE(c.n, 0) AS current_streak
FROM totals t
LEFT JOIN longest l ON l.sa_scholar_id = t.sa_scholar_id
LEFT JOIN runs c ON c.sa_scholar_id = t.sa_scholar_id AND c.last_day = t.last_counted_day
