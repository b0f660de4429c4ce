SELECT d.full_date AS snapshot_date, d.year, d.month, d.month_name, dd.department_name,
       count(*) FILTER (WHERE f.is_active) AS active_headcount,
       count(*) FILTER (WHERE f.is_termination) AS terminations,
       CASE WHEN count(*) FILTER (WHERE f.is_active) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE f.is_termination))::DOUBLE
                 / (count(*) FILTER (WHERE f.is_active))::DOUBLE * 100.0 END AS attrition_rate_pct
FROM fact_headcount_snapshot f
JOIN dim_date d USING (date_sk)
JOIN dim_department dd USING (department_sk)
GROUP BY ALL
