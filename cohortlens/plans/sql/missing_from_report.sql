-- params: scoring
WITH {cohort},
seen AS (
    SELECT sa_scholar_id, MAX(CASE WHEN attendance_status IN ('P', 'T') THEN date_key END) AS last_attended_day
    FROM daily_status
    WHERE date_key >= (SELECT MIN(start_date) FROM school_calendar WHERE school_year = '{year}') AND date_key <= DATE '{as_of}'
      AND attendance_status IS NOT NULL AND attendance_status <> 'N/A' AND sa_scholar_id IS NOT NULL
    GROUP BY 1
)
SELECT s.sa_scholar_id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM profiles p WHERE p.sa_scholar_id = s.sa_scholar_id) THEN 'no_profile'
         WHEN NOT EXISTS (SELECT 1 FROM profiles p WHERE p.sa_scholar_id = s.sa_scholar_id AND p.ispreregistered = 'No') THEN 'preregistered'
         WHEN NOT EXISTS (SELECT 1 FROM qual q WHERE q.sa_scholar_id = s.sa_scholar_id) THEN 'roster_departed'
         WHEN NOT EXISTS (SELECT 1 FROM daily_status d WHERE d.sa_scholar_id = s.sa_scholar_id AND d.date_key = DATE '{as_of}') THEN 'no_status_on_date'
         WHEN NOT EXISTS (SELECT 1 FROM pairs p WHERE p.sa_scholar_id = s.sa_scholar_id AND p.start_date IS NOT NULL) THEN 'no_calendar'
         WHEN NOT EXISTS (SELECT 1 FROM win w WHERE w.sa_scholar_id = s.sa_scholar_id) THEN 'no_countable_day'
         ELSE 'early_leaver' END AS reason,
    s.last_attended_day
FROM seen s
WHERE NOT EXISTS (SELECT 1 FROM features f WHERE f.sa_scholar_id = s.sa_scholar_id)
