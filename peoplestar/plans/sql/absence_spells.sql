WITH days AS (
    SELECT rtrim(employee_id, ' ') AS employee_id, work_date, bool_and(coalesce(rtrim(attendance_code, ' ') = 'A', false)) AS absent
    FROM attendance_records GROUP BY 1, 2
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY work_date)
              - row_number() OVER (PARTITION BY employee_id, absent ORDER BY work_date) AS run FROM days
),
found AS (SELECT employee_id, run, count(*) AS n, max(work_date) AS last FROM runs WHERE absent GROUP BY 1, 2)
SELECT employee_id, sum(n)::BIGINT AS absent_days, count(*) AS spells, max(n) AS longest_spell_days, max(last) AS last_absence,
       (count(*) * count(*) * sum(n))::BIGINT AS bradford_factor
FROM found GROUP BY 1
