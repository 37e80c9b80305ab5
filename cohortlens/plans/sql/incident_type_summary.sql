-- params: scoring
SELECT incidenttype_nm, COUNT(*) AS row_count, COUNT(DISTINCT idnumber) AS students,
    CASE WHEN incidenttype_nm LIKE 'REPRIMAND%' THEN 'reprimand'
         WHEN incidenttype_nm LIKE 'SUSPENSION%' THEN 'suspension' ELSE 'none' END AS counted_as
FROM incidents GROUP BY incidenttype_nm
