SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date, login_time NULLS LAST, log_id) AS place
FROM measured_sessions
WHERE user_id IS NOT NULL AND date IS NOT NULL
