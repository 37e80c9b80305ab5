-- params: training
WITH {cohort}
SELECT scholar_grade, COUNT(*) AS students, CAST(SUM(CASE WHEN attrited THEN 1 ELSE 0 END) AS BIGINT) AS leavers,
    SUM(CASE WHEN attrited THEN 1 ELSE 0 END) / COUNT(*) AS attrition_rate
FROM features GROUP BY scholar_grade
