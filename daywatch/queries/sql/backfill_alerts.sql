SELECT d.user_id, d.name, d.department, d.role, d.date, risk_score, risk_level, application_used, files_accessed,
       round_even(login_hour_deviation, 3) AS login_hour_dev, round_even(data_transfer_zscore, 3) AS data_zscore,
       round_even(files_outside_role_pct, 3) AS files_outside_pct
FROM score_daily_risk d JOIN activity_log USING (user_id, date)
WHERE risk_level = 'High'
QUALIFY log_id = max(log_id) OVER (PARTITION BY d.user_id, d.date)
