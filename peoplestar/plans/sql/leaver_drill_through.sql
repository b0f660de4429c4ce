SELECT h.employee_id, s.department_name, s.snapshot_date, e.exit_reason, e.attrition_category,
       s.tenure_days
FROM snapshot_named s
JOIN dim_employee_history h USING (employee_sk)
JOIN dim_employee_enrichment e USING (employee_sk)
WHERE s.is_termination
