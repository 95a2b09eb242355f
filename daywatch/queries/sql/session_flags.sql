SELECT log_id, user_id, date, login_hour, CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend_access,
       file_accessed, owner_department, confidential, outside_access, usb
FROM flagged_sessions
