WITH s AS (SELECT * FROM snapshot_named WHERE date_sk = 20241231),
d AS (
    SELECT department_name, false AS is_total,
           nullif(count(DISTINCT employee_sk) FILTER (WHERE is_active), 0) AS active_headcount,
           nullif(count(DISTINCT employee_sk) FILTER (WHERE is_termination), 0) AS terminations
    FROM s GROUP BY department_name
    UNION ALL
    SELECT NULL, true,
           nullif(count(DISTINCT employee_sk) FILTER (WHERE is_active), 0),
           nullif(count(DISTINCT employee_sk) FILTER (WHERE is_termination), 0)
    FROM s)
SELECT department_name, is_total, active_headcount, terminations,
       CASE WHEN active_headcount IS NULL OR active_headcount = 0 THEN NULL
            ELSE terminations::DOUBLE / active_headcount::DOUBLE END AS attrition_rate
FROM d
