-- params: training
WITH {cohort},
long AS (
    SELECT 'new_scholar' AS feature, CAST(new_scholar AS VARCHAR) AS value, attrited FROM features
    UNION ALL SELECT 'gender_female', CAST(gender_female AS VARCHAR), attrited FROM features
    UNION ALL SELECT 'ell_status', CAST(ell_status AS VARCHAR), attrited FROM features
    UNION ALL SELECT 'sped_status', CAST(sped_status AS VARCHAR), attrited FROM features
    UNION ALL SELECT 'frpl_status', CAST(frpl_status AS VARCHAR), attrited FROM features
    UNION ALL SELECT 'commute', CAST(commute AS VARCHAR), attrited FROM features
    UNION ALL SELECT 'scholar_grade', scholar_grade, attrited FROM features
    UNION ALL SELECT 'school_name', school_name, attrited FROM features
)
SELECT feature, value, COUNT(*) AS students, CAST(SUM(CASE WHEN attrited THEN 1 ELSE 0 END) AS BIGINT) AS leavers,
    SUM(CASE WHEN attrited THEN 1 ELSE 0 END) / COUNT(*) AS attrition_rate
FROM long GROUP BY feature, value
