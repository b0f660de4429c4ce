SELECT load_date, employee_id, reason FROM rejected
