SELECT log_id, user_id, date, login_location, usual_location, ip_address, files_accessed, data_transferred_mb
FROM flagged_sessions JOIN usual_locations USING (user_id)
WHERE volume_mb >= 300 AND confidential AND login_location <> usual_location
