SELECT log_id, user_id, date, login_hour, files_accessed, data_transferred_mb
FROM flagged_sessions
WHERE (login_hour = 23 OR login_hour <= 3) AND volume_mb >= 600 AND confidential
