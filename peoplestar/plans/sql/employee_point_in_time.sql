SELECT employee_id, employee_sk, department_id, job_grade_id, manager_id, location
FROM dim_employee_history
WHERE effective_start_date <= DATE '2024-12-31' AND DATE '2024-12-31' < effective_end_date
