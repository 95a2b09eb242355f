SELECT record_id, user_id, date, received_at,
       CAST(CAST(timezone('UTC', received_at) AS DATE) - date AS INTEGER) AS days_late,
       EXISTS (FROM activity_log s WHERE s.user_id = r.user_id AND s.date = r.date) AS reopens_logged_day
FROM accepted_records r
WHERE days_late >= 2
