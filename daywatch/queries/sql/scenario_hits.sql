SELECT scenario, precedence, log_id, user_id, date, is_anomaly
FROM (
    SELECT 'resignation_usb' AS scenario, 1 AS precedence, log_id FROM detect_resignation_usb
    UNION ALL SELECT 'odd_hour_download', 2, log_id FROM detect_odd_hour_download
    UNION ALL SELECT 'odd_hour_usb', 3, log_id FROM detect_odd_hour_usb
    UNION ALL SELECT 'unusual_location', 4, log_id FROM detect_unusual_location
    UNION ALL SELECT 'outside_dept_access', 5, log_id FROM detect_outside_dept_access
) JOIN activity_log USING (log_id)
