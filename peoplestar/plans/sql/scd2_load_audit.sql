WITH loads AS (SELECT DISTINCT load_date FROM accepted),
first_seen AS (SELECT employee_id, min(l) AS first_load FROM staged GROUP BY employee_id),
per_load AS (
    SELECT L.load_date,
           (SELECT count(*) FROM staged s JOIN first_seen f USING (employee_id)
            WHERE s.l = L.load_date AND f.first_load = L.load_date) AS new_employees,
           (SELECT count(*) FROM opened o WHERE o.l = L.load_date AND o.prev_sig IS NOT NULL) AS changed_employees,
           (SELECT count(*) FROM staged s WHERE s.l = L.load_date) AS staged_n,
           (SELECT count(*) FROM first_seen f WHERE f.first_load < L.load_date
              AND f.employee_id NOT IN (SELECT employee_id FROM staged s WHERE s.l = L.load_date))
               AS absent_employees,
           (SELECT count(*) FROM opened o WHERE o.l <= L.load_date) AS versions_after
    FROM loads L)
SELECT load_date, new_employees, changed_employees,
       staged_n - new_employees - changed_employees AS unchanged_employees,
       absent_employees, versions_after
FROM per_load
