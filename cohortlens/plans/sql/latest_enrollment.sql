-- params: scoring
WITH {cohort}
SELECT sa_scholar_id, new_v_returning FROM enr
