WITH seen AS NOT MATERIALIZED (
    SELECT s.log_id AS id, s.date, e.date AS seen_date, e.* EXCLUDE (date)
    FROM activity_log s JOIN flagged_sessions e ON e.user_id = s.user_id AND e.log_id <= s.log_id
    WHERE s.date IS NOT NULL AND e.date IS NOT NULL
)
SELECT id AS log_id, * EXCLUDE (id) FROM ${scores_as_seen}
