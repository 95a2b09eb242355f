WITH explained AS (
    SELECT s.log_id, coalesce(arg_min(scenario, precedence), 'unmatched') AS scenario
    FROM activity_log s LEFT JOIN scenario_hits USING (log_id)
    WHERE s.is_anomaly = 1
    GROUP BY s.log_id
)
SELECT scenario, title, count(log_id) AS sessions,
       100 * sessions / (SELECT nullif(count(*), 0) FROM explained) AS share_pct
FROM (SELECT * FROM scenario_titles UNION ALL SELECT 'unmatched', 'Unmatched')
LEFT JOIN explained USING (scenario)
GROUP BY scenario, title
