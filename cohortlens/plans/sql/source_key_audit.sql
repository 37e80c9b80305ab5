-- params: scoring
WITH t AS (
    SELECT 'daily_status' AS table_name, sa_scholar_id AS k FROM daily_status
    UNION ALL SELECT 'profiles', sa_scholar_id FROM profiles
    UNION ALL SELECT 'exits', ioa_student_id FROM exits
    UNION ALL SELECT 'enrollments', sa_scholar_id FROM enrollments
    UNION ALL SELECT 'contacts', sa_scholar_id FROM contacts
    UNION ALL SELECT 'commutes', sa_scholar_id FROM commutes
    UNION ALL SELECT 'incidents', idnumber FROM incidents
),
per_key AS (SELECT table_name, k, COUNT(*) AS n FROM t GROUP BY 1, 2),
keys AS (
    SELECT table_name, CAST(SUM(n) AS BIGINT) AS row_count,
        CAST(COALESCE(SUM(CASE WHEN k IS NULL THEN n END), 0) AS BIGINT) AS null_ids,
        COUNT(k) AS distinct_ids,
        COUNT(CASE WHEN k IS NOT NULL AND n > 1 THEN 1 END) AS repeated_ids
    FROM per_key GROUP BY 1
),
d AS (
    SELECT 'daily_status' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM daily_status)) AS distinct_rows
    UNION ALL SELECT 'profiles', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM profiles))
    UNION ALL SELECT 'exits', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM exits))
    UNION ALL SELECT 'enrollments', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM enrollments))
    UNION ALL SELECT 'contacts', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM contacts))
    UNION ALL SELECT 'commutes', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM commutes))
    UNION ALL SELECT 'incidents', (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM incidents))
)
SELECT keys.table_name, row_count, null_ids, distinct_ids, repeated_ids, row_count - distinct_rows AS repeated_rows
FROM keys JOIN d ON keys.table_name = d.table_name
