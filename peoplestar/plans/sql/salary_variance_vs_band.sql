WITH pg AS (
    SELECT f.*, (f.date_sk // 10000)::INTEGER AS pay_year, g.grade_name
    FROM fact_payroll_monthly f JOIN dim_job_grade g USING (job_grade_sk)),
by_grade AS (
    SELECT pay_year, grade_name, sum(gross_pay)::DOUBLE / count(DISTINCT employee_sk)::DOUBLE AS avg_salary
    FROM pg GROUP BY pay_year, grade_name),
years AS (SELECT DISTINCT (date_sk // 10000)::INTEGER AS pay_year FROM fact_payroll_monthly),
grid AS (
    SELECT y.pay_year, g.grade_name,
           (g.salary_band_min + g.salary_band_max)::DOUBLE / 2.0 AS midpoint
    FROM dim_job_grade g, years y)
SELECT grid.pay_year, grid.grade_name, b.avg_salary, grid.midpoint,
       CASE WHEN grid.midpoint IS NULL OR grid.midpoint = 0 THEN NULL
            ELSE (coalesce(b.avg_salary, 0.0) - grid.midpoint) / grid.midpoint END AS variance_pct
FROM grid LEFT JOIN by_grade b ON b.pay_year = grid.pay_year AND b.grade_name = grid.grade_name
