SELECT e.age_band, e.gender, count(DISTINCT f.employee_sk) AS headcount,
       CASE WHEN e.gender = 'Male' THEN -count(DISTINCT f.employee_sk)
            ELSE count(DISTINCT f.employee_sk) END AS headcount_signed
FROM fact_headcount_snapshot f JOIN dim_employee_enrichment e USING (employee_sk)
WHERE f.date_sk = 20241231 AND f.is_active
GROUP BY e.age_band, e.gender
