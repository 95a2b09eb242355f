WITH activity_log AS (SELECT * FROM accepted_records)
SELECT * FROM ${flagged_sessions}
