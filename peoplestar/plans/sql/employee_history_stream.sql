SELECT * FROM dim_employee_history
