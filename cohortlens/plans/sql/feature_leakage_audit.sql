-- params: training
WITH {cohort},
enr_full AS (
    SELECT sa_scholar_id, date_key FROM (
        SELECT *, row_number() OVER (PARTITION BY sa_scholar_id
            ORDER BY date_key DESC NULLS FIRST, new_v_returning ASC NULLS LAST) AS rn
        FROM enrollments WHERE school_yr = '{year}'
    ) WHERE rn = 1
),
n AS (SELECT COUNT(*) AS cohort_students FROM features)
SELECT 'enrollments' AS source, (SELECT cohort_students FROM n) AS cohort_students,
    (SELECT COUNT(*) FROM features f JOIN enr_full e ON e.sa_scholar_id = f.sa_scholar_id
      WHERE e.date_key IS NULL OR e.date_key > DATE '{as_of}') AS students_after_as_of
UNION ALL
SELECT 'commutes', (SELECT cohort_students FROM n),
    (SELECT COUNT(*) FROM features f WHERE EXISTS (SELECT 1 FROM commutes c
      WHERE c.sa_scholar_id = f.sa_scholar_id AND CAST(c.computed_at AS DATE) > DATE '{as_of}'))
UNION ALL
SELECT 'contacts', (SELECT cohort_students FROM n),
    (SELECT COUNT(*) FROM features f WHERE EXISTS (SELECT 1 FROM contacts c
      WHERE c.sa_scholar_id = f.sa_scholar_id AND CAST(c.updated_at AS DATE) > DATE '{as_of}'))
