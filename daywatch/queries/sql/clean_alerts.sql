SELECT * REPLACE (
    CASE WHEN isfinite(risk_score) THEN risk_score END AS risk_score,
    CASE WHEN isfinite(login_hour_dev) THEN login_hour_dev END AS login_hour_dev,
    CASE WHEN isfinite(data_zscore) THEN data_zscore END AS data_zscore,
    CASE WHEN isfinite(files_outside_pct) THEN files_outside_pct END AS files_outside_pct
)
FROM alert_log
