SELECT department_name, pay_year, pay_month,
       sum(gross_pay)::DECIMAL(22, 2) AS total_payroll_cost,
       sum(net_pay)::DECIMAL(22, 2) AS total_net_pay,
       sum(overtime_pay)::DECIMAL(22, 2) AS total_overtime_pay,
       sum(deductions)::DECIMAL(22, 2) AS total_deductions,
       count(DISTINCT employee_sk) AS paid_employees,
       sum(gross_pay)::DOUBLE / count(DISTINCT employee_sk)::DOUBLE AS avg_payroll_per_employee,
       CASE WHEN sum(gross_pay) = 0 THEN NULL
            ELSE sum(overtime_pay)::DOUBLE / sum(gross_pay)::DOUBLE END AS overtime_share
FROM payroll_named GROUP BY department_name, pay_year, pay_month
