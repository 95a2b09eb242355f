WITH high AS (SELECT user_id, date FROM score_daily_risk WHERE risk_level = 'High')
SELECT user_id, name, department, date AS last_date, risk_score, risk_level,
       (SELECT count(*) FROM high h WHERE h.user_id = d.user_id AND h.date >= d.date - 29) AS high_days_30,
       (SELECT max(h.date) FROM high h WHERE h.user_id = d.user_id) AS last_high_date,
       (SELECT count(*) FROM alert_log a WHERE a.user_id = d.user_id) AS earlier_alerts,
       (SELECT resignation_date FROM employees e WHERE e.user_id = d.user_id) AS resignation_date
FROM (SELECT * FROM score_daily_risk QUALIFY date = max(date) OVER (PARTITION BY user_id)) d
