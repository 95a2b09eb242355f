SELECT count(*) AS total_rows,
       count(*) FILTER (is_anomaly = 0) AS normal_rows,
       count(*) FILTER (is_anomaly = 1) AS anomalous_rows,
       count(*) FILTER (is_anomaly IS NULL) AS unlabelled_rows,
       100 * normal_rows / nullif(total_rows, 0) AS normal_pct,
       100 * anomalous_rows / nullif(total_rows, 0) AS anomalous_pct,
       count(DISTINCT user_id) AS users,
       avg(volume_mb) AS mean_mb,
       avg(volume_mb) FILTER (is_anomaly = 0) AS normal_mean_mb,
       avg(volume_mb) FILTER (is_anomaly = 1) AS anomalous_mean_mb,
       count(*) FILTER (usb_connected AND is_anomaly = 0) AS normal_usb,
       count(*) FILTER (usb_connected AND is_anomaly = 1) AS anomalous_usb
FROM measured_sessions
