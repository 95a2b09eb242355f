SELECT CAST(h AS INTEGER) AS login_hour,
       count(*) FILTER (is_anomaly = 0) AS normal_sessions,
       count(*) FILTER (is_anomaly = 1) AS anomalous_sessions
FROM range(24) AS hours(h) LEFT JOIN measured_sessions s ON s.login_hour = h
GROUP BY h
