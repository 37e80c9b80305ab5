-- params: scoring
-- status: known_status
WITH known_status AS (
    SELECT * FROM daily_status WHERE loaded_at < CAST(DATE '{as_of}' + 1 AS TIMESTAMP) OR loaded_at IS NULL
),
{cohort}
SELECT sa_scholar_id, scholar_grade, total_days, tardy_percent, absent_percent FROM rates
