WITH seen AS NOT MATERIALIZED (
    SELECT r.record_id AS id, r.date, e.date AS seen_date, e.* EXCLUDE (date)
    FROM accepted_records r JOIN known_sessions e ON e.user_id = r.user_id
    WHERE e.record_id IS NULL OR e.record_id = r.record_id
)
SELECT id AS record_id, * EXCLUDE (id) FROM ${scores_as_seen}
