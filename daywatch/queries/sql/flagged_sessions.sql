SELECT s.*, e.owner_department, e.confidential,
       CASE WHEN e.owner_department IS NULL OR e.owner_department = s.department THEN 0 ELSE 1 END AS outside_access
FROM measured_sessions s
LEFT JOIN ruling_entries e ON e.file_name = CASE WHEN s.file_accessed = 1 THEN s.files_accessed END
