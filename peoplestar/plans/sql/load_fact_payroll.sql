SELECT * FROM fact_payroll_monthly
