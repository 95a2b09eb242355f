SELECT record_id, date_trunc('second', received_at) AS alert_timestamp, r.user_id, name, department, role, r.date,
       risk_score, risk_level, application_used, files_accessed,
       round_even(login_hour_deviation, 3) AS login_hour_dev, round_even(data_transfer_zscore, 3) AS data_zscore,
       round_even(files_outside_role_pct, 3) AS files_outside_pct
FROM score_live_stream JOIN accepted_records r USING (record_id)
WHERE alert_triggered
