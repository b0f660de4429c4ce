WITH attributes AS (
    SELECT s.*, e.gender, e.ethnicity, e.age_band, h.location, g.grade_name
    FROM snapshot_named s JOIN dim_employee_enrichment e USING (employee_sk) JOIN dim_employee_history h USING (employee_sk)
    JOIN dim_job_grade g USING (job_grade_sk)
),
sliced AS (
    SELECT *, 'gender' AS dimension, rtrim(gender, ' ') AS value FROM attributes
    UNION ALL SELECT *, 'ethnicity', rtrim(ethnicity, ' ') FROM attributes
    UNION ALL SELECT *, 'age_band', age_band FROM attributes
    UNION ALL SELECT *, 'location', rtrim(location, ' ') FROM attributes
    UNION ALL SELECT *, 'grade', rtrim(grade_name, ' ') FROM attributes
)
SELECT snapshot_date, dimension, value, nullif(count(DISTINCT employee_sk) FILTER (WHERE is_active), 0) AS active_headcount,
       nullif(count(DISTINCT employee_sk) FILTER (WHERE is_termination), 0) AS terminations,
       nullif(count(DISTINCT employee_sk) FILTER (WHERE is_termination), 0)::DOUBLE
           / nullif(count(DISTINCT employee_sk) FILTER (WHERE is_active), 0) AS attrition_rate
FROM sliced GROUP BY 1, 2, 3
