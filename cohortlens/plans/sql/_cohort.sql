-- Shared steps of one cohort build: enrolled pairs, calendar, window rows,
-- counts and rates, latest status, exits, label, kept rows, side tables and
-- the collapsed feature rows. Placeholders: {as_of}, {year}, {rep_start},
-- {sus_start}, and {status}, the daily status relation.
qual AS (
    SELECT sa_scholar_id FROM profiles
    WHERE ispreregistered = 'No' AND (last_sa_day IS NULL OR last_sa_day > DATE '{as_of}')
),
cohort AS (
    SELECT DISTINCT d.sa_scholar_id,
        CASE WHEN d.scholar_grade = 'K' THEN '0' ELSE d.scholar_grade END AS scholar_grade
    FROM {status} d
    WHERE d.date_key = DATE '{as_of}' AND d.sa_scholar_id IN (SELECT sa_scholar_id FROM qual)
),
pairs AS (
    SELECT c.sa_scholar_id, c.scholar_grade, k.start_date, k.end_date
    FROM cohort c
    LEFT JOIN (SELECT * FROM school_calendar WHERE school_year = '{year}') k ON c.scholar_grade = k.scholar_grade
),
win AS (
    SELECT p.sa_scholar_id, p.scholar_grade, p.start_date, p.end_date, d.date_key, d.school_cd,
        d.ell_status, d.sped_status, d.frpl_status, d.attendance_status, d.excused
    FROM pairs p JOIN {status} d ON d.sa_scholar_id = p.sa_scholar_id
    WHERE d.date_key >= p.start_date AND d.date_key <= LEAST(p.end_date, DATE '{as_of}')
      AND d.attendance_status IS NOT NULL AND d.attendance_status <> 'N/A'
),
counts AS (
    SELECT sa_scholar_id, scholar_grade, start_date, end_date,
        CAST(SUM(CASE WHEN attendance_status = 'P' THEN 1 ELSE 0 END) AS BIGINT) AS present_days,
        CAST(SUM(CASE WHEN attendance_status = 'T' THEN 1 ELSE 0 END) AS BIGINT) AS tardy_days,
        CAST(SUM(CASE WHEN attendance_status IN ('P', 'T') THEN 1 ELSE 0 END) AS BIGINT) AS total_for_tardy,
        CAST(SUM(CASE WHEN attendance_status = 'A' AND excused = 'False' THEN 1 ELSE 0 END) AS BIGINT) AS absent_days,
        CAST(SUM(CASE WHEN attendance_status = 'A' AND excused = 'True' THEN 1 ELSE 0 END) AS BIGINT) AS excused_absent_days
    FROM win GROUP BY 1, 2, 3, 4
),
counts2 AS (
    SELECT *, present_days + tardy_days + absent_days + excused_absent_days AS total_days FROM counts
),
rates AS (
    SELECT *,
        CASE WHEN total_for_tardy > 0
             THEN ((20000 * tardy_days + total_for_tardy) // (2 * total_for_tardy))::DOUBLE / 10000 ELSE 0.0 END AS tardy_percent,
        CASE WHEN total_days > 0
             THEN ((20000 * absent_days + total_days) // (2 * total_days))::DOUBLE / 10000 ELSE 0.0 END AS absent_percent
    FROM counts2
),
status AS (
    SELECT sa_scholar_id, school_cd, ell_status, sped_status, frpl_status FROM (
        SELECT *, row_number() OVER (PARTITION BY sa_scholar_id ORDER BY date_key DESC,
            school_cd ASC NULLS LAST, ell_status ASC NULLS LAST, sped_status ASC NULLS LAST, frpl_status ASC NULLS LAST) AS rn
        FROM win
    ) WHERE rn = 1
),
ex AS (
    SELECT sa_scholar_id, last_sa_day FROM (
        SELECT ioa_student_id AS sa_scholar_id, last_day_at_school AS last_sa_day,
            row_number() OVER (PARTITION BY ioa_student_id ORDER BY last_day_at_school DESC NULLS FIRST) AS rn
        FROM exits WHERE school_year = '{year}'
    ) WHERE rn = 1
),
labelled AS (
    SELECT r.*, e.last_sa_day,
        COALESCE(CASE WHEN r.scholar_grade = '12' THEN e.last_sa_day + 1 < r.end_date
                      ELSE e.last_sa_day < r.end_date END, false) AS attrited
    FROM rates r LEFT JOIN ex e ON r.sa_scholar_id = e.sa_scholar_id
),
kept AS (
    SELECT * FROM labelled WHERE last_sa_day IS NULL OR last_sa_day >= start_date + 7
),
enr AS (
    SELECT sa_scholar_id, new_v_returning FROM (
        SELECT *, row_number() OVER (PARTITION BY sa_scholar_id
            ORDER BY date_key DESC NULLS FIRST, new_v_returning ASC NULLS LAST) AS rn
        FROM enrollments WHERE school_yr = '{year}'
    ) WHERE rn = 1
),
commute_rec AS (
    SELECT sa_scholar_id, t AS commute_time,
        CASE WHEN t <= 599 THEN 1
             WHEN t > 600 AND t <= 1199 THEN 2
             WHEN t > 1200 AND t <= 1799 THEN 3
             WHEN t > 1800 AND t <= 2399 THEN 4
             WHEN t > 2400 AND t <= 2999 THEN 5
             WHEN t > 3000 AND t <= 3599 THEN 6
             ELSE 7 END AS commute
    FROM (SELECT sa_scholar_id, CAST(COALESCE(NULLIF(transit_time, ''), NULLIF(walking_time, '')) AS DOUBLE) AS t FROM commutes)
),
inc AS (
    SELECT * FROM (
        SELECT idnumber AS sa_scholar_id,
            CAST(SUM(CASE WHEN incidenttype_nm LIKE 'REPRIMAND%'
                AND CAST(incident_dt AS DATE) BETWEEN DATE '{rep_start}' AND DATE '{as_of}' THEN 1 ELSE 0 END) AS BIGINT) AS total_rep,
            CAST(SUM(CASE WHEN incidenttype_nm LIKE 'SUSPENSION%'
                AND CAST(incident_dt AS DATE) BETWEEN DATE '{sus_start}' AND DATE '{as_of}' THEN 1 ELSE 0 END) AS BIGINT) AS total_sus
        FROM incidents GROUP BY 1
    ) WHERE total_rep > 0 OR total_sus > 0
),
addr AS (
    SELECT sa_scholar_id, MIN(address) AS address FROM contacts GROUP BY 1
),
candidates AS (
    SELECT k.*, COALESCE(p.gender = 'Female', false) AS gender_female, COALESCE(c.commute, 7) AS commute,
        COUNT(*) OVER (PARTITION BY k.sa_scholar_id) AS n_candidates,
        row_number() OVER (PARTITION BY k.sa_scholar_id
            ORDER BY k.start_date, k.scholar_grade, COALESCE(c.commute, 7), COALESCE(p.gender = 'Female', false)) AS rn
    FROM kept k
    LEFT JOIN profiles p ON p.sa_scholar_id = k.sa_scholar_id
    LEFT JOIN commute_rec c ON c.sa_scholar_id = k.sa_scholar_id
),
features AS (
    SELECT f.sa_scholar_id, f.last_sa_day,
        (e.new_v_returning = 'New' OR f.scholar_grade = '0'
            OR (e.new_v_returning IS NULL AND f.scholar_grade IN ('1', '2', '3', '4'))) IS TRUE AS new_scholar,
        f.start_date, f.end_date, DATE '{as_of}' AS run_date, f.attrited, f.gender_female,
        s.ell_status, s.sped_status, s.frpl_status, f.tardy_percent, f.absent_percent, f.total_days,
        COALESCE(i.total_rep, 0) AS total_rep, COALESCE(i.total_sus, 0) AS total_sus,
        f.scholar_grade, s.school_cd AS school_name, a.address, CAST(f.commute AS INTEGER) AS commute
    FROM (SELECT * FROM candidates WHERE rn = 1) f
    LEFT JOIN enr e ON e.sa_scholar_id = f.sa_scholar_id
    LEFT JOIN status s ON s.sa_scholar_id = f.sa_scholar_id
    LEFT JOIN inc i ON i.sa_scholar_id = f.sa_scholar_id
    LEFT JOIN addr a ON a.sa_scholar_id = f.sa_scholar_id
)
