SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY place DESC) AS INTEGER) AS position,
       log_id, date, login_time,
       CASE WHEN file_accessed = 1 THEN files_accessed ELSE 'No File Access' END AS file_shown,
       application_used, volume_mb AS data_transferred_mb, login_location,
       CASE WHEN is_anomaly = 1 THEN 'Anomaly' ELSE 'Normal' END AS label_shown
FROM ordered_sessions
QUALIFY position <= 15
