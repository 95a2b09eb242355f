SELECT user_id, count(*) AS active_days, min(date) AS first_date, max(date) AS last_date,
       avg(total_mb) AS mean_daily_mb, stddev_samp(total_mb) AS std_daily_mb, max(total_mb) AS max_daily_mb
FROM daily_profile
GROUP BY user_id
