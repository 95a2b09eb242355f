SELECT user_id, login_location AS usual_location
FROM activity_log
WHERE user_id IS NOT NULL AND login_location IS NOT NULL
GROUP BY user_id, login_location
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, login_location) = 1
