SELECT user_id, name, department, role, date,
       least(abs(earliest_login_hour - avg(earliest_login_hour) OVER habit),
             24 - abs(earliest_login_hour - avg(earliest_login_hour) OVER habit)) AS login_hour_deviation,
       (total_mb - avg(total_mb) OVER everything) / (stddev_samp(total_mb) OVER everything + 1e-5)
           AS data_transfer_zscore,
       CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend_access,
       CASE WHEN file_accesses > 0 THEN outside_accesses / file_accesses ELSE 0 END AS files_outside_role_pct,
       CAST(sum(usb_count) OVER last_week AS BIGINT) AS usb_freq_7day,
       CAST(len(list_distinct(flatten(list(locations) OVER last_week))) AS INTEGER) AS distinct_locations_7day,
       is_anomaly
FROM daily_profile
WINDOW everything AS (PARTITION BY user_id),
       habit AS (PARTITION BY user_id ORDER BY date ROWS 29 PRECEDING),
       last_week AS (PARTITION BY user_id ORDER BY date ROWS 6 PRECEDING)
