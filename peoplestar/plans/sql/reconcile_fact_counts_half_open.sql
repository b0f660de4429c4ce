WITH p AS (
    SELECT p.*, (SELECT count(*) FROM dim_employee_history h
                 JOIN dim_department d ON d.department_id = rtrim(p.department, ' ')
                 JOIN dim_job_grade g ON g.job_grade_id = rtrim(p.job_grade, ' ')
                 WHERE h.employee_id = rtrim(p.employee_id, ' ')
                   AND p.pay_date >= h.effective_start_date AND p.pay_date < h.effective_end_date) AS m
    FROM payroll_records p),
a AS (
    SELECT a.*, (SELECT count(*) FROM dim_employee_history h
                 JOIN dim_department d ON d.department_id = rtrim(a.department, ' ')
                 WHERE h.employee_id = rtrim(a.employee_id, ' ')
                   AND a.work_date >= h.effective_start_date AND a.work_date < h.effective_end_date) AS m
    FROM attendance_records a)
SELECT 'payroll' AS source, count(*) AS source_rows, sum(m)::BIGINT AS fact_rows,
       count(*) FILTER (WHERE m = 0) AS unmatched_rows, count(*) FILTER (WHERE m >= 2) AS multi_matched_rows,
       sum(m)::BIGINT - count(*) AS difference
FROM p
UNION ALL
SELECT 'attendance', count(*), sum(m)::BIGINT, count(*) FILTER (WHERE m = 0), count(*) FILTER (WHERE m >= 2),
       sum(m)::BIGINT - count(*)
FROM a
