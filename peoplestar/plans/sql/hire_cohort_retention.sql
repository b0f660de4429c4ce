WITH years AS (
    SELECT year(hire_date)::INTEGER AS hire_year, k::INTEGER AS years_since_hire, termination_date,
           (hire_date + to_years(k::INTEGER))::DATE AS anniversary, load_date
    FROM master CROSS JOIN range(0, 100) t(k) WHERE hire_date IS NOT NULL
)
SELECT hire_year, years_since_hire, count(*) AS employees,
       count(*) FILTER (WHERE termination_date IS NULL OR termination_date > anniversary) AS retained,
       count(*) FILTER (WHERE termination_date IS NULL OR termination_date > anniversary)::DOUBLE / count(*) AS retention_rate
FROM years WHERE anniversary <= load_date GROUP BY 1, 2
