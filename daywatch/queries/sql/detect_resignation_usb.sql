SELECT log_id, user_id, date, resignation_date, CAST(resignation_date - date AS INTEGER) AS days_left,
       files_accessed, data_transferred_mb
FROM measured_sessions JOIN employees USING (user_id)
WHERE usb_connected AND volume_mb >= 1000 AND date BETWEEN resignation_date - 7 AND resignation_date
