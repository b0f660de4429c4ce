WITH m AS (
    SELECT department_name, snapshot_date AS month_end, count(DISTINCT employee_sk) AS v
    FROM snapshot_named WHERE is_active GROUP BY ALL),
keys AS (
    SELECT department_name, month_end FROM m
    UNION
    SELECT department_name, last_day((month_end + INTERVAL 1 MONTH)::DATE) FROM m)
SELECT k.department_name, k.month_end, c.v AS current_value, p.v AS prior_month,
       CASE WHEN c.v IS NULL AND p.v IS NULL THEN NULL ELSE coalesce(c.v, 0) - coalesce(p.v, 0) END AS mom_change,
       CASE WHEN p.v IS NULL OR p.v = 0 THEN NULL
            ELSE (coalesce(c.v, 0) - coalesce(p.v, 0))::DOUBLE / p.v::DOUBLE END AS mom_change_pct
FROM keys k
LEFT JOIN m c ON c.department_name = k.department_name AND c.month_end = k.month_end
LEFT JOIN m p ON p.department_name = k.department_name
             AND p.month_end = last_day((k.month_end - INTERVAL 1 MONTH)::DATE)
