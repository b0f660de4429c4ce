WITH persons AS (
    SELECT employee_id AS id, rtrim(manager_id, ' ') AS m FROM master WHERE termination_date IS NULL OR termination_date > load_date
),
links AS (SELECT p.id, b.id AS boss FROM persons p LEFT JOIN persons b ON b.id = p.m AND b.id <> p.id),
above AS (
    SELECT * FROM (
        WITH RECURSIVE up AS (
            SELECT id, boss FROM links WHERE boss IS NOT NULL
            UNION SELECT u.id, l.boss FROM up u JOIN links l ON l.id = u.boss WHERE l.boss IS NOT NULL)
        SELECT * FROM up) x
),
circle AS (SELECT id FROM above WHERE id = boss),
looped AS (SELECT id FROM circle UNION SELECT id FROM above WHERE boss IN (SELECT id FROM circle)),
marked AS (SELECT l.*, l.id IN (SELECT id FROM looped) AS in_loop FROM links l)
SELECT l.id AS employee_id, l.boss AS manager_id, l.in_loop,
       CASE WHEN NOT l.in_loop THEN (SELECT count(*) FROM above a WHERE a.id = l.id)::INTEGER END AS level,
       CASE WHEN NOT l.in_loop THEN coalesce((SELECT max(a.boss) FROM above a JOIN links t ON t.id = a.boss WHERE a.id = l.id AND t.boss IS NULL), l.id) END
           AS top_employee_id,
       CASE WHEN NOT l.in_loop THEN (SELECT count(*) FROM above a WHERE a.boss = l.id) END AS total_reports
FROM marked l
