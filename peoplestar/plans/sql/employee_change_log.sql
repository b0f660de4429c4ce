WITH fields AS (
    SELECT employee_id, load_date, unnest([
        'first_name', 'last_name', 'full_name', 'email', 'phone', 'gender', 'ethnicity', 'date_of_birth', 'hire_date', 'termination_date',
        'exit_reason', 'status', 'employment_type', 'department', 'job_grade', 'job_title', 'region', 'country', 'cost_center',
        'manager_id', 'base_salary_usd', 'bonus_amount_usd', 'bonus_pct', 'total_comp_usd', 'years_of_service', 'attrition_risk_score',
        'source_system']) AS field, unnest([
        first_name::VARCHAR, last_name::VARCHAR, full_name::VARCHAR, email::VARCHAR, phone::VARCHAR, gender::VARCHAR, ethnicity::VARCHAR,
        date_of_birth::VARCHAR, hire_date::VARCHAR, termination_date::VARCHAR, exit_reason::VARCHAR, status::VARCHAR,
        employment_type::VARCHAR, department::VARCHAR, job_grade::VARCHAR, job_title::VARCHAR, region::VARCHAR, country::VARCHAR,
        cost_center::VARCHAR, manager_id::VARCHAR, base_salary_usd::VARCHAR, bonus_amount_usd::VARCHAR, bonus_pct::VARCHAR,
        total_comp_usd::VARCHAR, years_of_service::VARCHAR, attrition_risk_score::VARCHAR, source_system::VARCHAR]) AS value
    FROM accepted
),
compared AS (
    SELECT employee_id, load_date, field, lag(load_date) OVER w AS previous_load,
           rtrim(lag(value) OVER w, ' ') AS old_value, rtrim(value, ' ') AS new_value
    FROM fields WINDOW w AS (PARTITION BY employee_id, field ORDER BY load_date)
)
SELECT * FROM compared WHERE previous_load IS NOT NULL AND old_value IS DISTINCT FROM new_value
