WITH known AS (SELECT DISTINCT rtrim(employee_id, ' ') AS id FROM employee_extracts)
SELECT DISTINCT payroll_id, load_date, reason FROM (
    SELECT p.payroll_id, p.load_date, unnest([
        CASE WHEN NOT EXISTS (SELECT 1 FROM known k WHERE k.id = rtrim(p.employee_id, ' ')) THEN 'unknown_employee' END,
        CASE WHEN p.overtime_hours IS NULL OR p.overtime_pay_usd IS NULL THEN 'missing_overtime' END,
        CASE WHEN p.monthly_salary_usd IS NOT NULL AND p.overtime_pay_usd IS NOT NULL
                  AND p.deductions_usd IS NOT NULL AND p.net_pay_usd IS NOT NULL
                  AND p.net_pay_usd <> p.monthly_salary_usd + p.overtime_pay_usd - p.deductions_usd
             THEN 'net_mismatch' END,
        CASE WHEN p.pay_period IS DISTINCT FROM strftime(p.pay_date, '%Y-%m') THEN 'bad_period' END,
        CASE WHEN p.pay_date > DATE '2030-12-31' OR p.pay_date < DATE '2015-01-01' THEN 'date_outside_calendar' END,
        CASE WHEN p.job_grade IS NULL THEN 'missing_grade' END]) AS reason
    FROM payroll_records p) r
WHERE reason IS NOT NULL
