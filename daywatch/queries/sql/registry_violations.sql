SELECT log_id, s.user_id, date, s.name,
       CASE WHEN s.user_id IS NULL THEN 'missing_user' WHEN e.user_id IS NULL THEN 'unknown_user'
            ELSE 'after_resignation' END AS violation,
       resignation_date
FROM activity_log s LEFT JOIN employees e ON s.user_id = e.user_id
WHERE e.user_id IS NULL OR date > resignation_date
