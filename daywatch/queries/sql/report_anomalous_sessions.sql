SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY place) AS INTEGER) AS position, log_id,
       strftime(date, '%Y-%m-%d') || coalesce(' ' || login_time, '') AS session_time,
       CASE WHEN length(files_accessed) > 23 THEN files_accessed[1:21] || '..' ELSE files_accessed END AS file_shown,
       volume_mb AS data_transferred_mb, CASE WHEN usb_connected THEN 'TRUE' ELSE 'FALSE' END AS usb_shown,
       login_location[1:18] AS location_shown, ip_address, application_used[1:15] AS application_shown
FROM ordered_sessions
WHERE is_anomaly = 1
QUALIFY position <= 10
