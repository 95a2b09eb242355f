WITH days AS (
    SELECT row_number() OVER (ORDER BY date) AS position, * FROM grown_scored_days WHERE user_id = 'SVC-SYNC'
)
SELECT 'metadata' AS section, position, user_id, name, department, role FROM days WHERE position = 1
UNION ALL BY NAME
SELECT 'daily_activity' AS section, * FROM days
UNION ALL BY NAME
SELECT 'raw_sessions' AS section, * EXCLUDE (origin, source_id)
       REPLACE (if(isfinite(data_transferred_mb), data_transferred_mb, NULL) AS data_transferred_mb)
FROM grown_sessions WHERE user_id = 'SVC-SYNC'
