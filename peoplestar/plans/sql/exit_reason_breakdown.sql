SELECT exit_reason, count(DISTINCT employee_sk) AS attrition_count
FROM dim_employee_enrichment WHERE exit_reason IS NOT NULL GROUP BY exit_reason
