SELECT term, user_id, name, department, role
FROM user_directory, unnest(['VEN', 'svc-', 'h & d', 'É', '']) AS terms(term)
WHERE contains(lower(name), lower(term)) OR contains(lower(user_id), lower(term))
   OR contains(lower(department), lower(term))
