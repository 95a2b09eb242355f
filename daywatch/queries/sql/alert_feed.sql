SELECT rank() OVER (ORDER BY alert_timestamp DESC) AS feed_rank, *,
       coalesce(files_outside_pct > 0, false) AS outside_files_shown
FROM clean_alerts
