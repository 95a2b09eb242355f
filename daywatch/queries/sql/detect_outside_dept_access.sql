SELECT log_id, user_id, date, department, owner_department, files_accessed, data_transferred_mb
FROM flagged_sessions
WHERE volume_mb >= 100 AND confidential AND outside_access = 1
