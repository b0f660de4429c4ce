SELECT 'fact_payroll_monthly' AS fact_table, 'employee_sk' AS key_column,
       count(*) FILTER (WHERE f.employee_sk IS NULL OR f.employee_sk NOT IN (SELECT employee_sk FROM dim_employee_history WHERE employee_sk IS NOT NULL))
           AS orphan_rows,
       count(DISTINCT f.employee_sk) FILTER (WHERE f.employee_sk NOT IN (SELECT employee_sk FROM dim_employee_history WHERE employee_sk IS NOT NULL))
           AS orphan_values
FROM fact_payroll_monthly f
UNION ALL
SELECT 'fact_payroll_monthly' AS fact_table, 'department_sk' AS key_column,
       count(*) FILTER (WHERE f.department_sk IS NULL OR f.department_sk NOT IN (SELECT department_sk FROM dim_department WHERE department_sk IS NOT NULL))
           AS orphan_rows,
       count(DISTINCT f.department_sk) FILTER (WHERE f.department_sk NOT IN (SELECT department_sk FROM dim_department WHERE department_sk IS NOT NULL))
           AS orphan_values
FROM fact_payroll_monthly f
UNION ALL
SELECT 'fact_payroll_monthly' AS fact_table, 'date_sk' AS key_column,
       count(*) FILTER (WHERE f.date_sk IS NULL OR f.date_sk NOT IN (SELECT date_sk FROM dim_date WHERE date_sk IS NOT NULL))
           AS orphan_rows,
       count(DISTINCT f.date_sk) FILTER (WHERE f.date_sk NOT IN (SELECT date_sk FROM dim_date WHERE date_sk IS NOT NULL))
           AS orphan_values
FROM fact_payroll_monthly f
UNION ALL
SELECT 'fact_payroll_monthly' AS fact_table, 'job_grade_sk' AS key_column,
       count(*) FILTER (WHERE f.job_grade_sk IS NULL OR f.job_grade_sk NOT IN (SELECT job_grade_sk FROM dim_job_grade WHERE job_grade_sk IS NOT NULL))
           AS orphan_rows,
       count(DISTINCT f.job_grade_sk) FILTER (WHERE f.job_grade_sk NOT IN (SELECT job_grade_sk FROM dim_job_grade WHERE job_grade_sk IS NOT NULL))
           AS orphan_values
FROM fact_payroll_monthly f
UNION ALL
SELECT 'fact_attendance_daily' AS fact_table, 'employee_sk' AS key_column,
       count(*) FILTER (WHERE f.employee_sk IS NULL OR f.employee_sk NOT IN (SELECT employee_sk FROM dim_employee_history WHERE employee_sk IS NOT NULL))
           AS orphan_rows,
       count(DISTINCT f.employee_sk) FILTER (WHERE f.employee_sk NOT IN (SELECT employee_sk FROM dim_employee_history WHERE employee_sk IS NOT NULL))
           AS orphan_values
FROM fact_attendance_daily f
UNION ALL
SELECT 'fact_attendance_daily' AS fact_table, 'department_sk' AS key_column,
       count(*) FILTER (WHERE f.department_sk IS NULL OR f.department_sk NOT IN (SELECT department_sk FROM dim_department WHERE department_sk IS NOT NULL))
           AS orphan_rows,
       count(DISTINCT f.department_sk) FILTER (WHERE f.department_sk NOT IN (SELECT department_sk FROM dim_department WHERE department_sk IS NOT NULL))
           AS orphan_values
FROM fact_attendance_daily f
UNION ALL
SELECT 'fact_attendance_daily' AS fact_table, 'date_sk' AS key_column,
       count(*) FILTER (WHERE f.date_sk IS NULL OR f.date_sk NOT IN (SELECT date_sk FROM dim_date WHERE date_sk IS NOT NULL))
           AS orphan_rows,
       count(DISTINCT f.date_sk) FILTER (WHERE f.date_sk NOT IN (SELECT date_sk FROM dim_date WHERE date_sk IS NOT NULL))
           AS orphan_values
FROM fact_attendance_daily f
UNION ALL
SELECT 'fact_headcount_snapshot' AS fact_table, 'employee_sk' AS key_column,
       count(*) FILTER (WHERE f.employee_sk IS NULL OR f.employee_sk NOT IN (SELECT employee_sk FROM dim_employee_history WHERE employee_sk IS NOT NULL))
           AS orphan_rows,
       count(DISTINCT f.employee_sk) FILTER (WHERE f.employee_sk NOT IN (SELECT employee_sk FROM dim_employee_history WHERE employee_sk IS NOT NULL))
           AS orphan_values
FROM fact_headcount_snapshot f
UNION ALL
SELECT 'fact_headcount_snapshot' AS fact_table, 'department_sk' AS key_column,
       count(*) FILTER (WHERE f.department_sk IS NULL OR f.department_sk NOT IN (SELECT department_sk FROM dim_department WHERE department_sk IS NOT NULL))
           AS orphan_rows,
       count(DISTINCT f.department_sk) FILTER (WHERE f.department_sk NOT IN (SELECT department_sk FROM dim_department WHERE department_sk IS NOT NULL))
           AS orphan_values
FROM fact_headcount_snapshot f
UNION ALL
SELECT 'fact_headcount_snapshot' AS fact_table, 'date_sk' AS key_column,
       count(*) FILTER (WHERE f.date_sk IS NULL OR f.date_sk NOT IN (SELECT date_sk FROM dim_date WHERE date_sk IS NOT NULL))
           AS orphan_rows,
       count(DISTINCT f.date_sk) FILTER (WHERE f.date_sk NOT IN (SELECT date_sk FROM dim_date WHERE date_sk IS NOT NULL))
           AS orphan_values
FROM fact_headcount_snapshot f
UNION ALL
SELECT 'fact_headcount_snapshot' AS fact_table, 'job_grade_sk' AS key_column,
       count(*) FILTER (WHERE f.job_grade_sk IS NULL OR f.job_grade_sk NOT IN (SELECT job_grade_sk FROM dim_job_grade WHERE job_grade_sk IS NOT NULL))
           AS orphan_rows,
       count(DISTINCT f.job_grade_sk) FILTER (WHERE f.job_grade_sk NOT IN (SELECT job_grade_sk FROM dim_job_grade WHERE job_grade_sk IS NOT NULL))
           AS orphan_values
FROM fact_headcount_snapshot f
