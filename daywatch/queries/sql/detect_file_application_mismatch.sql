SELECT *
FROM (
    SELECT log_id, user_id, date, department, files_accessed, string_split(files_accessed, '.')[-1] AS extension,
           application_used
    FROM measured_sessions
    WHERE file_accessed = 1 AND department IS NOT NULL AND application_used IS NOT NULL
) s
WHERE NOT list_contains(coalesce(
    (SELECT list(application) FROM file_type_apps t WHERE t.extension = s.extension AND t.department = s.department),
    (SELECT list(application) FROM file_type_apps t WHERE t.extension = s.extension AND t.department IS NULL),
    (SELECT list(application) FROM approved_apps a WHERE a.department = s.department),
    []
), application_used)
