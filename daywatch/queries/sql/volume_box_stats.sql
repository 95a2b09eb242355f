WITH quartiles AS (
    SELECT is_anomaly, count(*) AS sessions, quantile_cont(volume_mb, 0.25) AS q1,
           quantile_cont(volume_mb, 0.5) AS median, quantile_cont(volume_mb, 0.75) AS q3
    FROM measured_sessions
    WHERE is_anomaly IS NOT NULL AND volume_mb IS NOT NULL
    GROUP BY is_anomaly
), fenced AS (
    SELECT q.*, volume_mb, volume_mb BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM quartiles q JOIN measured_sessions USING (is_anomaly)
)
SELECT is_anomaly, sessions, q1, median, q3, min(volume_mb) FILTER (inside) AS whisker_low,
       max(volume_mb) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM fenced
GROUP BY ALL
