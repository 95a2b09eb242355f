SELECT coalesce(e.file_name, s.files_accessed) AS file_name, e.owner_department, e.confidential,
       count(log_id) AS accesses, count(*) FILTER (outside_access = 1) AS outside_accesses,
       count(DISTINCT user_id) AS users, coalesce(sum(volume_mb), 0) AS total_mb
FROM (SELECT * FROM ruling_entries WHERE file_name NOT IN ('', 'None')) e
FULL JOIN (SELECT * FROM flagged_sessions WHERE file_accessed = 1) s ON e.file_name = s.files_accessed
GROUP BY ALL
