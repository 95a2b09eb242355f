SELECT if(log_id IS NULL, 'live', 'log') AS origin, coalesce(log_id, record_id) AS source_id,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY date, login_time NULLS LAST, log_id NULLS LAST, received_at, record_id) AS position,
       * EXCLUDE (log_id, record_id, received_at)
FROM (SELECT * FROM activity_log UNION ALL BY NAME SELECT * FROM accepted_records)
WHERE user_id IS NOT NULL AND date IS NOT NULL
