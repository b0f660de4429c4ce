SELECT department_name, snapshot_date, active_headcount, new_hires, terminations,
       avg_tenure_years, avg_tenure_days,
       CASE WHEN new_hires IS NULL AND terminations IS NULL THEN NULL
            ELSE coalesce(new_hires, 0) - coalesce(terminations, 0) END AS net_headcount_change,
       CASE WHEN active_headcount IS NULL OR active_headcount = 0 THEN NULL
            ELSE terminations::DOUBLE / active_headcount::DOUBLE END AS attrition_rate
FROM (
    SELECT department_name, snapshot_date,
           nullif(count(DISTINCT employee_sk) FILTER (WHERE is_active), 0) AS active_headcount,
           nullif(count(DISTINCT employee_sk) FILTER (WHERE is_active AND is_new_hire), 0) AS new_hires,
           nullif(count(DISTINCT employee_sk) FILTER (WHERE is_termination), 0) AS terminations,
           sum(tenure_days) FILTER (WHERE is_active)::DOUBLE
               / nullif(count(*) FILTER (WHERE is_active), 0)::DOUBLE / 365.0 AS avg_tenure_years,
           sum(tenure_days)::DOUBLE / count(*)::DOUBLE AS avg_tenure_days
    FROM snapshot_named GROUP BY department_name, snapshot_date) m
