WITH g AS (
    SELECT gender, sum(base_salary) AS s, count(base_salary) AS n
    FROM dim_employee GROUP BY gender),
t AS (SELECT sum(base_salary) AS s, count(base_salary) AS n FROM dim_employee),
r AS (
    SELECT g.gender,
           CASE WHEN t.n = 0 OR t.s = 0 OR g.n = 0 THEN NULL
                ELSE (g.s::DOUBLE / g.n::DOUBLE - t.s::DOUBLE / t.n::DOUBLE) / (t.s::DOUBLE / t.n::DOUBLE) END
               AS pay_equity_gap
    FROM g, t)
SELECT gender, pay_equity_gap, coalesce(abs(pay_equity_gap) >= 0.05, false) AS flagged FROM r
