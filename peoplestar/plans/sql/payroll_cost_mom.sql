WITH m AS (
    SELECT department_name, make_date(pay_year, pay_month, 1) AS p, sum(gross_pay)::DECIMAL(22, 2) AS v
    FROM payroll_named GROUP BY ALL HAVING sum(gross_pay) IS NOT NULL),
keys AS (
    SELECT department_name, p FROM m
    UNION
    SELECT department_name, (p + INTERVAL 1 MONTH)::DATE FROM m)
SELECT k.department_name, year(k.p)::INTEGER AS pay_year, month(k.p)::INTEGER AS pay_month,
       c.v AS current_value, pr.v AS prior_month,
       CASE WHEN c.v IS NULL AND pr.v IS NULL THEN NULL
            ELSE (coalesce(c.v, 0) - coalesce(pr.v, 0))::DECIMAL(23, 2) END AS mom_change,
       CASE WHEN pr.v IS NULL OR pr.v = 0 THEN NULL
            ELSE (coalesce(c.v, 0) - coalesce(pr.v, 0))::DOUBLE / pr.v::DOUBLE END AS mom_change_pct
FROM keys k
LEFT JOIN m c ON c.department_name = k.department_name AND c.p = k.p
LEFT JOIN m pr ON pr.department_name = k.department_name AND pr.p = (k.p - INTERVAL 1 MONTH)::DATE
