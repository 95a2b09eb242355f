SELECT * FROM flagged_sessions WHERE date IS NOT NULL
UNION ALL BY NAME
SELECT * FROM flagged_records
