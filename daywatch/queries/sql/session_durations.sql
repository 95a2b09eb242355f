SELECT log_id,
       timezone('UTC', date + login_clock) AS login_at,
       timezone('UTC', date + login_clock + to_seconds(duration_seconds)) AS logout_at,
       logout_clock < login_clock AS overnight,
       session_duration_mins
FROM measured_sessions
