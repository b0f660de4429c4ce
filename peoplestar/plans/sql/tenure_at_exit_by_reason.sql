SELECT exit_reason, count(*) AS leavers,
       avg(date_diff('day', hire_date, termination_date))::DOUBLE AS avg_tenure_days
FROM master WHERE hire_date IS NOT NULL AND termination_date >= hire_date GROUP BY exit_reason
