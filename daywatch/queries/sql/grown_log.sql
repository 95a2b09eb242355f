SELECT * REPLACE (row_number() OVER (ORDER BY log_id NULLS LAST, received_at, record_id) AS log_id)
FROM (SELECT * FROM activity_log UNION ALL BY NAME SELECT * FROM accepted_records)
