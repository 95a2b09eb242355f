SELECT user_id, first(name ORDER BY date) AS name, first(department ORDER BY date) AS department,
       first(role ORDER BY date) AS role, upper(replace(first(name ORDER BY date), 'ß', 'ss')) AS title_name,
       count(*) AS active_days, count(*) - count(risk_score) AS unscored_days,
       count(*) FILTER (is_anomaly = 1) AS anomalous_days,
       coalesce(max(risk_score), 0) AS max_score, coalesce(avg(risk_score), 0) AS avg_score,
       CASE WHEN max_score > 70 THEN 'HIGH' WHEN max_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS overall_level
FROM score_daily_risk
GROUP BY user_id
