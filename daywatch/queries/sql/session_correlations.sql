WITH measures AS (
    SELECT unnest(['data_transferred_mb', 'usb_connected', 'is_anomaly', 'login_hour', 'session_duration_mins']) AS name
), found AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS pairs,
           CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1 THEN corr(a.value, b.value) END
               AS correlation
    FROM session_values a JOIN session_values b USING (log_id)
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL
    GROUP BY a.measure, b.measure
)
SELECT measure_a, measure_b, coalesce(pairs, 0) AS pair_count, correlation
FROM (SELECT a.name AS measure_a, b.name AS measure_b FROM measures a, measures b)
LEFT JOIN found USING (measure_a, measure_b)
