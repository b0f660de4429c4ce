WITH m AS (
    SELECT department_name, pay_year, pay_month, sum(gross_pay)::DECIMAL(22, 2) AS v
    FROM payroll_named GROUP BY ALL HAVING sum(gross_pay) IS NOT NULL),
keys AS (
    SELECT department_name, pay_year, pay_month FROM m
    UNION
    SELECT department_name, pay_year + 1, pay_month FROM m)
SELECT k.department_name, k.pay_year::INTEGER AS pay_year, k.pay_month::INTEGER AS pay_month,
       c.v AS current_value, p.v AS prior_year,
       CASE WHEN c.v IS NULL AND p.v IS NULL THEN NULL
            ELSE (coalesce(c.v, 0) - coalesce(p.v, 0))::DECIMAL(23, 2) END AS yoy_change,
       CASE WHEN p.v IS NULL OR p.v = 0 THEN NULL
            ELSE (coalesce(c.v, 0) - coalesce(p.v, 0))::DOUBLE / p.v::DOUBLE END AS yoy_change_pct
FROM keys k
LEFT JOIN m c ON c.department_name = k.department_name AND c.pay_year = k.pay_year AND c.pay_month = k.pay_month
LEFT JOIN m p ON p.department_name = k.department_name AND p.pay_year = k.pay_year - 1 AND p.pay_month = k.pay_month
