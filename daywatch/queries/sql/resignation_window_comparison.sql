SELECT p.user_id, period, resignation_date, count(DISTINCT date) AS active_days, count(log_id) AS sessions,
       count(*) FILTER (usb_connected) AS usb_sessions, coalesce(sum(volume_mb), 0) AS total_mb,
       total_mb / nullif(active_days, 0) AS mb_per_active_day
FROM (
    SELECT user_id, resignation_date, unnest(['before', 'final_week']) AS period
    FROM employees WHERE resignation_date IS NOT NULL
) p
LEFT JOIN measured_sessions s
       ON s.user_id = p.user_id AND date <= resignation_date AND (date < resignation_date - 7) = (period = 'before')
GROUP BY p.user_id, period, resignation_date
