SELECT e.gender, g.grade_name,
       nullif(count(DISTINCT f.employee_sk) FILTER (WHERE f.is_active), 0) AS active_headcount,
       nullif(count(DISTINCT f.employee_sk) FILTER (WHERE f.is_termination), 0) AS terminations,
       CASE WHEN count(DISTINCT f.employee_sk) FILTER (WHERE f.is_active) = 0 THEN NULL
            ELSE (nullif(count(DISTINCT f.employee_sk) FILTER (WHERE f.is_termination), 0))::DOUBLE
                 / (count(DISTINCT f.employee_sk) FILTER (WHERE f.is_active))::DOUBLE END AS attrition_rate
FROM fact_headcount_snapshot f
LEFT JOIN dim_employee_enrichment e USING (employee_sk)
LEFT JOIN dim_job_grade g USING (job_grade_sk)
WHERE f.date_sk = 20241231
GROUP BY e.gender, g.grade_name
