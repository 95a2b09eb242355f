SELECT origin, source_id, user_id, position, date, login_time, s.is_anomaly,
       d.name, d.department, d.role, risk_score, risk_level
FROM grown_sessions s JOIN grown_scored_days d USING (user_id, date)
