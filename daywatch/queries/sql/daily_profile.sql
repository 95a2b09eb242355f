SELECT user_id,
       first(name ORDER BY log_id) FILTER (name IS NOT NULL) AS name,
       first(department ORDER BY log_id) FILTER (department IS NOT NULL) AS department,
       first(role ORDER BY log_id) FILTER (role IS NOT NULL) AS role,
       date,
       count(*) AS sessions,
       coalesce(sum(volume_mb), 0) AS total_mb,
       CAST(sum(usb) AS BIGINT) AS usb_count,
       CAST(sum(file_accessed) AS BIGINT) AS file_accesses,
       CAST(sum(outside_access) AS BIGINT) AS outside_accesses,
       min(login_hour) AS earliest_login_hour,
       list_sort(list_distinct(list(login_location))) AS locations,
       max(is_anomaly) AS is_anomaly
FROM flagged_sessions
WHERE user_id IS NOT NULL AND date IS NOT NULL
GROUP BY user_id, date
