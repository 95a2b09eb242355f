SELECT log_id, user_id, date,
       count(*) OVER so_far AS sessions,
       coalesce(sum(volume_mb) OVER so_far, 0) AS total_mb,
       CAST(sum(usb) OVER so_far AS BIGINT) AS usb_count,
       CAST(sum(file_accessed) OVER so_far AS BIGINT) AS file_accesses,
       CAST(sum(outside_access) OVER so_far AS BIGINT) AS outside_accesses,
       CASE WHEN file_accesses > 0 THEN outside_accesses / file_accesses ELSE 0 END AS files_outside_role_pct,
       min(login_hour) OVER so_far AS earliest_login_hour
FROM flagged_sessions
WHERE user_id IS NOT NULL AND date IS NOT NULL
WINDOW so_far AS (PARTITION BY user_id, date ORDER BY log_id)
