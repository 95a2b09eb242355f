SELECT feature,
       count(value) FILTER (is_anomaly = 0) AS normal_days,
       count(value) FILTER (is_anomaly = 1) AS anomalous_days,
       round_even(avg(value) FILTER (is_anomaly = 0), 3) AS normal_mean,
       round_even(avg(value) FILTER (is_anomaly = 1), 3) AS anomalous_mean
FROM unnest(['login_hour_deviation', 'data_transfer_zscore', 'files_outside_role_pct', 'usb_freq_7day',
             'distinct_locations_7day']) AS compared(feature)
LEFT JOIN feature_values USING (feature)
GROUP BY feature
