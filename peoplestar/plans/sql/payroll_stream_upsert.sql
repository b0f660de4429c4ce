SELECT DISTINCT ON (rtrim(payroll_id, ' '))
       rtrim(payroll_id, ' ') AS payroll_id, employee_id, pay_period, pay_date, department, region, job_grade,
       monthly_salary_usd, overtime_hours, overtime_pay_usd, deductions_usd, net_pay_usd, payroll_status,
       cost_center, source_system, load_date
FROM payroll_records
ORDER BY rtrim(payroll_id, ' '), load_date DESC
