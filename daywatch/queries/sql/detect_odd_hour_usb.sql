SELECT log_id, user_id, date, login_hour, files_accessed, data_transferred_mb
FROM measured_sessions
WHERE (login_hour >= 22 OR login_hour <= 4) AND volume_mb >= 500 AND usb_connected
