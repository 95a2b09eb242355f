SELECT user_id, date, is_anomaly,
       unnest(['login_hour_deviation', 'data_transfer_zscore', 'is_weekend_access', 'files_outside_role_pct',
               'usb_freq_7day', 'distinct_locations_7day']) AS feature,
       unnest([login_hour_deviation, data_transfer_zscore, is_weekend_access, files_outside_role_pct,
               usb_freq_7day, distinct_locations_7day]) AS value
FROM build_daily_features
