SELECT location, active_headcount,
       row_number() OVER (ORDER BY active_headcount DESC, location ASC NULLS LAST)::INTEGER AS rank
FROM (
    SELECT h.location, count(DISTINCT f.employee_sk) AS active_headcount
    FROM fact_headcount_snapshot f JOIN dim_employee_history h USING (employee_sk)
    WHERE f.date_sk = 20241231 AND f.is_active GROUP BY h.location) r
