WITH pg AS (
    SELECT f.*, (f.date_sk // 10000)::INTEGER AS pay_year, g.grade_name
    FROM fact_payroll_monthly f JOIN dim_job_grade g USING (job_grade_sk)),
by_grade AS (
    SELECT pay_year, grade_name, sum(gross_pay) AS gross, count(DISTINCT employee_sk) AS emps
    FROM pg GROUP BY pay_year, grade_name),
by_year AS (
    SELECT pay_year, sum(gross_pay) AS gross, count(DISTINCT employee_sk) AS emps FROM pg GROUP BY pay_year)
SELECT pay_year, grade_name, false AS is_total, gross::DOUBLE / emps::DOUBLE AS avg_salary FROM by_grade
UNION ALL
SELECT y.pay_year, NULL::VARCHAR AS grade_name, true AS is_total,
       CASE WHEN n.grades = 0 THEN NULL ELSE (y.gross::DOUBLE / y.emps::DOUBLE) / n.grades::DOUBLE END
FROM by_year y
JOIN (SELECT pay_year, count(*) FILTER (WHERE gross IS NOT NULL) AS grades FROM by_grade GROUP BY pay_year) n
  USING (pay_year)
