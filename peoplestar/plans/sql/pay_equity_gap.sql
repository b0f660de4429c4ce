WITH g AS (
    SELECT department_id, gender, sum(base_salary) AS s, count(base_salary) AS n
    FROM dim_employee GROUP BY department_id, gender),
d AS (
    SELECT department_id, sum(base_salary) AS s, count(base_salary) AS n
    FROM dim_employee GROUP BY department_id)
SELECT g.department_id, g.gender,
       CASE WHEN g.n = 0 THEN NULL ELSE g.s::DOUBLE / g.n::DOUBLE END AS group_mean,
       CASE WHEN d.n = 0 THEN NULL ELSE d.s::DOUBLE / d.n::DOUBLE END AS department_mean,
       CASE WHEN d.n = 0 OR d.s = 0 OR g.n = 0 THEN NULL
            ELSE (g.s::DOUBLE / g.n::DOUBLE - d.s::DOUBLE / d.n::DOUBLE) / (d.s::DOUBLE / d.n::DOUBLE) END
           AS pay_equity_gap
FROM g JOIN d ON g.department_id IS NOT DISTINCT FROM d.department_id
