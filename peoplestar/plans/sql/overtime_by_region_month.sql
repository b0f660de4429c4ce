SELECT h.location, (f.date_sk // 10000)::INTEGER AS pay_year, (f.date_sk // 100 % 100)::INTEGER AS pay_month,
       sum(f.overtime_pay)::DECIMAL(22, 2) AS overtime_pay,
       sum(f.gross_pay)::DECIMAL(22, 2) AS payroll_cost,
       CASE WHEN sum(f.gross_pay) = 0 THEN NULL
            ELSE sum(f.overtime_pay)::DOUBLE / sum(f.gross_pay)::DOUBLE END AS overtime_share
FROM fact_payroll_monthly f JOIN dim_employee_history h USING (employee_sk)
GROUP BY ALL
