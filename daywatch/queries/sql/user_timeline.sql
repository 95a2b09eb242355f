SELECT log_id, place AS position, date, login_time, files_accessed, application_used, volume_mb AS data_transferred_mb,
       s.is_anomaly, risk_score, risk_level
FROM ordered_sessions s JOIN score_daily_risk USING (user_id, date)
WHERE user_id = 'SVC-SYNC'
