-- params: scoring
WITH {cohort}
SELECT school_name, COUNT(*) AS students, AVG(tardy_percent) AS mean_tardy_percent,
    AVG(absent_percent) AS mean_absent_percent, CAST(SUM(total_rep) AS BIGINT) AS reprimands,
    CAST(SUM(total_sus) AS BIGINT) AS suspensions, CAST(SUM(CASE WHEN new_scholar THEN 1 ELSE 0 END) AS BIGINT) AS new_students
FROM features GROUP BY school_name
