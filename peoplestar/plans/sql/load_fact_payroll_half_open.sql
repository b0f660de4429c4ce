SELECT * FROM fact_payroll_half_open
