WITH scaled AS (
    SELECT user_id, date, feature,
           (value - avg(value) OVER same)
               / CASE WHEN min(value) OVER same < max(value) OVER same THEN stddev_pop(value) OVER same ELSE 1 END AS z
    FROM feature_values
    WINDOW same AS (PARTITION BY feature)
)
SELECT user_id, date,
       max(z) FILTER (feature = 'login_hour_deviation') AS login_hour_deviation,
       max(z) FILTER (feature = 'data_transfer_zscore') AS data_transfer_zscore,
       max(z) FILTER (feature = 'is_weekend_access') AS is_weekend_access,
       max(z) FILTER (feature = 'files_outside_role_pct') AS files_outside_role_pct,
       max(z) FILTER (feature = 'usb_freq_7day') AS usb_freq_7day,
       max(z) FILTER (feature = 'distinct_locations_7day') AS distinct_locations_7day
FROM scaled
GROUP BY user_id, date
