SELECT month_end, rolling_avg_headcount, rolling_terminations,
       CASE WHEN rolling_avg_headcount IS NULL OR rolling_avg_headcount = 0 THEN NULL
            ELSE rolling_terminations::DOUBLE / rolling_avg_headcount END AS rolling_attrition_rate,
       ytd_terminations
FROM (
    SELECT me.snapshot_date AS month_end,
           (SELECT avg(c)::DOUBLE FROM (
                SELECT count(DISTINCT employee_sk) AS c FROM snapshot_named s
                WHERE s.is_active AND s.snapshot_date BETWEEN (me.snapshot_date - INTERVAL 11 MONTH)::DATE
                      AND me.snapshot_date
                GROUP BY s.snapshot_date) x) AS rolling_avg_headcount,
           (SELECT nullif(count(DISTINCT employee_sk), 0) FROM snapshot_named s
            WHERE s.is_termination AND s.snapshot_date BETWEEN (me.snapshot_date - INTERVAL 11 MONTH)::DATE
                  AND me.snapshot_date) AS rolling_terminations,
           (SELECT nullif(count(DISTINCT employee_sk), 0) FROM snapshot_named s
            WHERE s.is_termination AND s.snapshot_date BETWEEN make_date(year(me.snapshot_date)::INTEGER, 1, 1)
                  AND me.snapshot_date) AS ytd_terminations
    FROM month_ends me) r
