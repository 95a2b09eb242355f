SELECT department, date, count(*) AS users, count(*) FILTER (risk_level = 'Low') AS low_users,
       count(*) FILTER (risk_level = 'Medium') AS medium_users, count(*) FILTER (risk_level = 'High') AS high_users,
       count(*) - count(risk_score) AS unscored_users, avg(risk_score) AS mean_score, max(risk_score) AS max_score
FROM score_daily_risk
WHERE department IS NOT NULL
GROUP BY department, date
