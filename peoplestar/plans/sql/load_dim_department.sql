SELECT * FROM dim_department
