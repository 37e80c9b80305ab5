WITH each_value AS (
    SELECT sa_scholar_id, date_key, loaded_at, 'scholar_grade' AS attribute, scholar_grade AS value FROM daily_status
    UNION ALL SELECT sa_scholar_id, date_key, loaded_at, 'school_cd', school_cd FROM daily_status
    UNION ALL SELECT sa_scholar_id, date_key, loaded_at, 'ell_status', CAST(ell_status AS VARCHAR) FROM daily_status
    UNION ALL SELECT sa_scholar_id, date_key, loaded_at, 'sped_status', CAST(sped_status AS VARCHAR) FROM daily_status
    UNION ALL SELECT sa_scholar_id, date_key, loaded_at, 'frpl_status', CAST(frpl_status AS VARCHAR) FROM daily_status
),
days AS (
    SELECT * FROM each_value WHERE value IS NOT NULL AND sa_scholar_id IS NOT NULL AND date_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sa_scholar_id, attribute, date_key ORDER BY loaded_at DESC NULLS LAST, value) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sa_scholar_id, attribute ORDER BY date_key)
        - row_number() OVER (PARTITION BY sa_scholar_id, attribute, value ORDER BY date_key) AS island
    FROM days
)
SELECT sa_scholar_id, attribute, value, MIN(date_key) AS valid_from, MAX(date_key) AS valid_to, COUNT(*) AS days
FROM numbered GROUP BY sa_scholar_id, attribute, value, island
