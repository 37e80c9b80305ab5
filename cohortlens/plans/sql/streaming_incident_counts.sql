-- params: scoring
SELECT idnumber AS sa_scholar_id,
    COUNT(DISTINCT CASE WHEN incidenttype_nm LIKE 'REPRIMAND%' THEN incident_id END) AS reprimands,
    COUNT(DISTINCT CASE WHEN incidenttype_nm LIKE 'SUSPENSION%' THEN incident_id END) AS suspensions
FROM incidents
WHERE incidenttype_nm LIKE 'REPRIMAND%' OR incidenttype_nm LIKE 'SUSPENSION%'
GROUP BY idnumber
