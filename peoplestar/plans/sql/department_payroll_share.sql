WITH d AS (
    SELECT department_name, sum(gross_pay)::DECIMAL(22, 2) AS payroll_cost
    FROM payroll_named WHERE pay_year = 2024 GROUP BY department_name)
SELECT department_name, payroll_cost,
       CASE WHEN (SELECT sum(payroll_cost) FROM d) = 0 THEN NULL
            ELSE payroll_cost::DOUBLE / (SELECT sum(payroll_cost) FROM d)::DOUBLE END AS share
FROM d
