-- params: scoring
WITH {cohort}
SELECT sa_scholar_id, school_cd, ell_status, sped_status, frpl_status FROM status
