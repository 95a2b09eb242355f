WITH used AS (
    SELECT is_anomaly, log10(volume_mb) AS size FROM measured_sessions WHERE is_anomaly IS NOT NULL AND volume_mb > 0
), ends AS (
    SELECT min(size) AS low, max(size) - min(size) AS span FROM used HAVING count(*) > 0
), binned AS (
    SELECT is_anomaly, CASE WHEN span = 0 THEN 1 ELSE least(floor((size - low) * 50 / span) + 1, 50) END AS number
    FROM used, ends
)
SELECT CAST(bin AS INTEGER) AS bin,
       pow(10, low + span * (bin - 1) / 50) AS lower_mb,
       pow(10, low + span * bin / 50) AS upper_mb,
       (SELECT count(*) FROM binned WHERE number = bin AND is_anomaly = 0) AS normal_sessions,
       (SELECT count(*) FROM binned WHERE number = bin AND is_anomaly = 1) AS anomalous_sessions
FROM range(1, 51) AS bins(bin), ends
