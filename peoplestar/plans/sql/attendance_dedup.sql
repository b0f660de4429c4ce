SELECT DISTINCT ON (attendance_id) * FROM attendance_records ORDER BY attendance_id
