WITH labels AS (
    SELECT is_anomaly, count(*) AS days, CAST(round(count(*) / 5) AS BIGINT) AS held_out
    FROM build_daily_features
    WHERE is_anomaly IS NOT NULL AND login_hour_deviation IS NOT NULL AND data_transfer_zscore IS NOT NULL
    GROUP BY is_anomaly
)
SELECT split, CAST(sum(size) AS BIGINT) AS user_days, CAST(sum(size * is_anomaly) AS BIGINT) AS anomalous_days,
       100 * anomalous_days / user_days AS anomaly_rate_pct
FROM (SELECT is_anomaly, unnest(['train', 'test']) AS split, unnest([days - held_out, held_out]) AS size FROM labels)
GROUP BY split
HAVING user_days > 0
