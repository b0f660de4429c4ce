SELECT d.full_date AS snapshot_date, d.year, d.month, d.month_name, d.fiscal_year, d.fiscal_quarter,
       dd.department_name, g.grade_name,
       count(*) AS employees_on_roster,
       count(*) FILTER (WHERE f.is_active) AS active_headcount,
       count(*) FILTER (WHERE f.is_new_hire) AS new_hires,
       count(*) FILTER (WHERE f.is_termination) AS terminations,
       sum(f.tenure_days)::DOUBLE / count(f.tenure_days)::DOUBLE / 365.0 AS avg_tenure_years
FROM fact_headcount_snapshot f
JOIN dim_date d USING (date_sk)
JOIN dim_department dd USING (department_sk)
JOIN dim_job_grade g USING (job_grade_sk)
GROUP BY ALL
