SELECT e.employee_sk, e.attrition_risk_score, e.base_salary,
       (SELECT avg(f.tenure_days)::DOUBLE FROM fact_headcount_snapshot f WHERE f.employee_sk = e.employee_sk)
           AS avg_tenure_days
FROM dim_employee_enrichment e
