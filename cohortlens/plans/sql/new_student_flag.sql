-- params: scoring
WITH {cohort}
SELECT c.sa_scholar_id, c.scholar_grade, e.new_v_returning,
    (e.new_v_returning = 'New' OR c.scholar_grade = '0'
        OR (e.new_v_returning IS NULL AND c.scholar_grade IN ('1', '2', '3', '4'))) IS TRUE AS new_scholar
FROM counts2 c LEFT JOIN enr e ON e.sa_scholar_id = c.sa_scholar_id
