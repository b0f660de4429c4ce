SELECT 'dim_date' AS table_name, date_sk::VARCHAR AS key_value, count(*) AS occurrences
FROM dim_date GROUP BY date_sk HAVING count(*) > 1 OR date_sk IS NULL
UNION ALL
SELECT 'dim_department', department_sk::VARCHAR, count(*) FROM dim_department GROUP BY department_sk
HAVING count(*) > 1 OR department_sk IS NULL
UNION ALL
SELECT 'dim_job_grade', job_grade_sk::VARCHAR, count(*) FROM dim_job_grade GROUP BY job_grade_sk
HAVING count(*) > 1 OR job_grade_sk IS NULL
UNION ALL
SELECT 'dim_employee', employee_sk::VARCHAR, count(*) FROM dim_employee_history GROUP BY employee_sk
HAVING count(*) > 1 OR employee_sk IS NULL
