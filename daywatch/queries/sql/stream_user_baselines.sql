WITH activity_log AS (SELECT * FROM grown_log), days AS (
    SELECT *, max(date) OVER (PARTITION BY user_id) - date AS age FROM ${daily_profile}
)
SELECT user_id, live_records, count(*) AS active_days, max(date) AS last_date, avg(total_mb) AS mean_daily_mb,
       stddev_samp(total_mb) AS std_daily_mb, avg(earliest_login_hour) FILTER (age <= 29) AS mean_login_hour_30day,
       CAST(sum(usb_count) FILTER (age <= 6) AS BIGINT) AS usb_freq_7day,
       CAST(len(list_distinct(flatten(list(locations) FILTER (age <= 6)))) AS INTEGER) AS distinct_locations_7day
FROM days JOIN (SELECT user_id, count(*) AS live_records FROM accepted_records GROUP BY user_id) USING (user_id)
GROUP BY user_id, live_records
