SELECT *, CAST(row_number() OVER (ORDER BY anomaly_rate_pct DESC, department) AS INTEGER) AS rate_rank
FROM (
    SELECT department, count(*) AS labelled_sessions, count(*) FILTER (is_anomaly = 1) AS anomalous_sessions,
           100 * anomalous_sessions / labelled_sessions AS anomaly_rate_pct,
           (SELECT 100 * avg(is_anomaly) FROM activity_log) AS overall_rate_pct
    FROM activity_log
    WHERE is_anomaly IS NOT NULL AND department IS NOT NULL
    GROUP BY department
)
