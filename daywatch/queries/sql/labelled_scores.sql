SELECT model_type, user_id, date, is_anomaly, raw_score, risk_score
FROM (
    SELECT 'autoencoder' AS model_type, user_id, date, raw_score, risk_score FROM score_daily_risk
    UNION ALL SELECT 'isolation_forest', user_id, date, raw_score, risk_score FROM score_with_stored_forest
) JOIN build_daily_features USING (user_id, date)
WHERE is_anomaly IS NOT NULL AND raw_score IS NOT NULL
