SELECT DISTINCT user_id, name, department, role,
       replace(regexp_replace(name, '([^ ])[^ ]*', '\1', 'g'), ' ', '') AS initials
FROM daily_profile
