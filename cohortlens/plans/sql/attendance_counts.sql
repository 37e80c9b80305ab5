-- params: scoring
WITH {cohort}
SELECT sa_scholar_id, scholar_grade, start_date, end_date, present_days, tardy_days, total_for_tardy,
    absent_days, excused_absent_days, total_days
FROM counts2
