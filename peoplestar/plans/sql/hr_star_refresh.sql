SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_department', count(*) FROM dim_department
UNION ALL SELECT 'dim_job_grade', count(*) FROM dim_job_grade
UNION ALL SELECT 'dim_employee', count(*) FROM dim_employee_history
UNION ALL SELECT 'fact_payroll_monthly', count(*) FROM fact_payroll_monthly
UNION ALL SELECT 'fact_attendance_daily', count(*) FROM fact_attendance_daily
UNION ALL SELECT 'fact_headcount_snapshot', count(*) FROM fact_headcount_snapshot
