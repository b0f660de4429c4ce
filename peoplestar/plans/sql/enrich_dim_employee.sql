SELECT * FROM dim_employee_enrichment
