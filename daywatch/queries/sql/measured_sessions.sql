SELECT *,
       CAST(hour(login_clock) AS INTEGER) AS login_hour,
       (date_diff('second', login_clock, logout_clock) + 86400) % 86400 AS duration_seconds,
       duration_seconds / 60 AS session_duration_mins
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(login_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN try_cast(login_time AS TIME) END AS login_clock,
           CASE WHEN regexp_full_match(logout_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN try_cast(logout_time AS TIME) END AS logout_clock,
           CASE WHEN isfinite(data_transferred_mb) THEN data_transferred_mb END AS volume_mb,
           CASE WHEN files_accessed NOT IN ('', 'None') THEN 1 ELSE 0 END AS file_accessed,
           CASE WHEN usb_connected THEN 1 ELSE 0 END AS usb
    FROM activity_log
)
