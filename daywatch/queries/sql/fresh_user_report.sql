WITH scores AS (
    WITH activity_log AS (SELECT * FROM grown_log WHERE user_id = 'SVC-SYNC')
    SELECT * FROM ${score_with_stored_forest}
)
SELECT user_id, 'isolation_forest' AS model_type, first(name ORDER BY date) AS name,
       first(department ORDER BY date) AS department, first(role ORDER BY date) AS role,
       count(*) AS active_days, count(*) - count(risk_score) AS unscored_days,
       count(*) FILTER (is_anomaly = 1) AS anomalous_days,
       coalesce(max(risk_score), 0) AS max_score, coalesce(avg(risk_score), 0) AS avg_score,
       CASE WHEN max_score > 70 THEN 'HIGH' WHEN max_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS overall_level,
       list({'date': date, 'risk_score': risk_score, 'risk_level': risk_level}
            ORDER BY risk_score DESC NULLS LAST, date)[:8] AS top_days,
       (SELECT coalesce(list(log_id ORDER BY position), []) FROM report_anomalous_sessions
        WHERE user_id = 'SVC-SYNC') AS anomalous_log_ids
FROM upsert_live_features JOIN scores USING (user_id, date)
GROUP BY user_id
