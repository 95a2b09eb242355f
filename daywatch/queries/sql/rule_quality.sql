SELECT *,
       coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS "precision",
       coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM (
    SELECT scenario, count(log_id) AS hits, count(*) FILTER (is_anomaly = 1) AS true_positives,
           count(*) FILTER (is_anomaly = 0) AS false_positives,
           count(log_id) FILTER (is_anomaly IS NULL) AS unlabelled_hits,
           (SELECT count(*) FROM activity_log WHERE is_anomaly = 1) - true_positives AS false_negatives
    FROM (SELECT scenario FROM scenario_titles UNION ALL SELECT 'any')
    LEFT JOIN (
        SELECT scenario, log_id, is_anomaly FROM scenario_hits
        UNION SELECT 'any', log_id, is_anomaly FROM scenario_hits
    ) USING (scenario)
    GROUP BY scenario
)
