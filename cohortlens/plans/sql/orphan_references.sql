-- params: scoring
WITH known AS (SELECT DISTINCT sa_scholar_id FROM daily_status),
t AS (
    SELECT 'profiles' AS table_name, sa_scholar_id AS k FROM profiles
    UNION ALL SELECT 'exits', ioa_student_id FROM exits
    UNION ALL SELECT 'enrollments', sa_scholar_id FROM enrollments
    UNION ALL SELECT 'contacts', sa_scholar_id FROM contacts
    UNION ALL SELECT 'commutes', sa_scholar_id FROM commutes
    UNION ALL SELECT 'incidents', idnumber FROM incidents
),
names AS (SELECT DISTINCT table_name FROM t)
SELECT names.table_name,
    COALESCE((SELECT COUNT(*) FROM t WHERE t.table_name = names.table_name AND t.k IS NOT NULL
        AND t.k NOT IN (SELECT sa_scholar_id FROM known)), 0) AS orphan_rows,
    COALESCE((SELECT COUNT(DISTINCT t.k) FROM t WHERE t.table_name = names.table_name AND t.k IS NOT NULL
        AND t.k NOT IN (SELECT sa_scholar_id FROM known)), 0) AS orphan_ids
FROM names
