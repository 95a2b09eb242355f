SELECT * EXCLUDE (alert_timestamp), min(alert_timestamp) AS first_alert_at, max(alert_timestamp) AS last_alert_at,
       count(*) AS alert_count
FROM clean_alerts
GROUP BY ALL
