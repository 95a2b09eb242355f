SELECT *
FROM (
    SELECT user_id, first(name ORDER BY date) AS name, first(department ORDER BY date) AS department,
           first(role ORDER BY date) AS role,
           list({'date': date, 'risk_score': risk_score, 'risk_level': risk_level} ORDER BY date) AS daily_activity
    FROM score_daily_risk
    GROUP BY user_id
) JOIN (
    SELECT user_id, count(*) AS session_count, arg_min(log_id, place) AS first_log_id,
           arg_max(log_id, place) AS last_log_id
    FROM ordered_sessions
    GROUP BY user_id
) USING (user_id)
