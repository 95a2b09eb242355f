SELECT (SELECT count(*) FROM user_directory) AS directory_entries, count(DISTINCT user_id) AS monitored_users,
       (SELECT count(*) FROM alert_log) AS alerts, count(*) AS user_days,
       count(*) FILTER (is_anomaly = 1) AS anomalous_days, 100 * avg(is_anomaly) AS anomalous_day_pct
FROM daily_profile
