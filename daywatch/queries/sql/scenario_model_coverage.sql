SELECT scenario, count(user_id) AS user_days, count(*) FILTER (risk_level = 'Low') AS low_days,
       count(*) FILTER (risk_level = 'Medium') AS medium_days, count(*) FILTER (risk_level = 'High') AS high_days,
       avg(risk_score) AS mean_score
FROM (SELECT scenario FROM scenario_titles UNION ALL SELECT 'none')
LEFT JOIN (
    SELECT DISTINCT user_id, date, risk_score, risk_level, coalesce(scenario, 'none') AS scenario
    FROM score_daily_risk LEFT JOIN scenario_hits USING (user_id, date)
) USING (scenario)
GROUP BY scenario
