WITH unscored AS (SELECT * FROM upsert_live_features)
SELECT user_id, date, o.risk_score AS old_score, o.risk_level AS old_level,
       n.risk_score AS new_score, n.risk_level AS new_level,
       (SELECT count(*) FROM accepted_records r WHERE r.user_id = o.user_id AND r.date = o.date) AS added_records
FROM score_daily_risk o JOIN ${autoencoder_scores} n USING (user_id, date)
WHERE o.risk_level <> n.risk_level
