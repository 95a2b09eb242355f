SELECT 'log' AS origin, log_id AS source_id, * EXCLUDE (log_id) FROM activity_log
UNION ALL BY NAME
SELECT 'live' AS origin, record_id AS source_id, * EXCLUDE (record_id, received_at) FROM accepted_records
