-- Parquet statistics leave NaN out, and DuckDB then takes isnan() to be false; so NaN is recognised by its text.
SELECT date_trunc('second', alert_timestamp) AS alert_timestamp,
       nullif(COLUMNS('^(user_id|name|department|role)$'), ''), date,
       if(risk_score::VARCHAR LIKE '%nan', NULL, risk_score) AS risk_score,
       nullif(COLUMNS('^(risk_level|application_used|files_accessed)$'), ''),
       if(login_hour_dev::VARCHAR LIKE '%nan', NULL, login_hour_dev) AS login_hour_dev,
       if(data_zscore::VARCHAR LIKE '%nan', NULL, data_zscore) AS data_zscore,
       if(files_outside_pct::VARCHAR LIKE '%nan', NULL, files_outside_pct) AS files_outside_pct
FROM alert_log
