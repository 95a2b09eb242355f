WITH unscored AS (SELECT * FROM calendar_features)
SELECT user_id, date, b.risk_score AS batch_score, b.risk_level AS batch_level,
       l.risk_score AS live_score, l.risk_level AS live_level,
       b.login_hour_deviation - l.login_hour_deviation AS hour_deviation_gap,
       b.usb_freq_7day - l.usb_freq_7day AS usb_gap,
       b.distinct_locations_7day - l.distinct_locations_7day AS locations_gap
FROM score_daily_risk b JOIN ${autoencoder_scores} l USING (user_id, date)
WHERE b.risk_level <> l.risk_level
