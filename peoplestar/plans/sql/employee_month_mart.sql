WITH pay AS (
    SELECT rtrim(employee_id, ' ') AS e, last_day(pay_date) AS m, count(*) AS pay_records, sum(monthly_salary_usd) AS base_pay,
           sum(overtime_pay_usd) AS overtime_pay, sum(deductions_usd) AS deductions, sum(net_pay_usd) AS net_pay
    FROM (SELECT DISTINCT ON (rtrim(payroll_id, ' ')) * FROM payroll_records ORDER BY rtrim(payroll_id, ' '), load_date DESC) p
    GROUP BY 1, 2
),
att AS (
    SELECT e, last_day(work_date) AS m, count(*) AS attendance_days, count(*) FILTER (WHERE absent) AS absent_days, sum(h) AS hours_worked
    FROM (SELECT rtrim(employee_id, ' ') AS e, work_date, bool_and(coalesce(rtrim(attendance_code, ' ') = 'A', false)) AS absent, sum(hours_worked) AS h
          FROM (SELECT DISTINCT ON (attendance_id) * FROM attendance_records) a GROUP BY 1, 2) d
    GROUP BY 1, 2
),
months AS (SELECT e, m FROM pay UNION SELECT e, m FROM att)
SELECT k.e AS employee_id, k.m AS month_end, h.department_id, h.job_grade_id, rtrim(h.location, ' ') AS location,
       coalesce(pay_records, 0) AS pay_records, base_pay, overtime_pay, deductions, net_pay,
       coalesce(attendance_days, 0) AS attendance_days, coalesce(absent_days, 0) AS absent_days, hours_worked
FROM months k LEFT JOIN pay p ON p.e = k.e AND p.m = k.m LEFT JOIN att a ON a.e = k.e AND a.m = k.m
LEFT JOIN dim_employee_history h ON h.employee_id = k.e AND h.effective_start_date <= k.m AND k.m < h.effective_end_date
