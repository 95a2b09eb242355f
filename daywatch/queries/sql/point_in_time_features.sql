SELECT f.* REPLACE (p.zscore AS data_transfer_zscore)
FROM build_daily_features f
JOIN (
    SELECT user_id, date, (total_mb - avg(total_mb) OVER so_far) / (stddev_samp(total_mb) OVER so_far + 1e-5) AS zscore
    FROM daily_profile
    WINDOW so_far AS (PARTITION BY user_id ORDER BY date)
) p USING (user_id, date)
