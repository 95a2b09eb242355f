SELECT log_id, user_id, date, department, application_used
FROM activity_log s
WHERE department IS NOT NULL AND application_used IS NOT NULL
  AND NOT EXISTS (FROM approved_apps a WHERE a.department = s.department AND a.application = s.application_used)
