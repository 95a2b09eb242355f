SELECT record_id, r.user_id, date, login_hour, file_accessed, owner_department, confidential, outside_access,
       e.user_id IS NOT NULL AS known_user, e.department AS registry_department, base_location, resignation_date,
       login_location <> base_location AS away_from_base
FROM flagged_records r LEFT JOIN employees e ON e.user_id = r.user_id
