SELECT log_id, is_anomaly,
       unnest(['data_transferred_mb', 'usb_connected', 'is_anomaly', 'login_hour', 'session_duration_mins']) AS measure,
       unnest([volume_mb, CAST(usb_connected AS INTEGER), is_anomaly, login_hour, session_duration_mins]) AS value
FROM measured_sessions
