SELECT f.* REPLACE (
    least(c.gap, 24 - c.gap) AS login_hour_deviation,
    CAST(c.usb_sessions AS BIGINT) AS usb_freq_7day,
    CAST(c.places AS INTEGER) AS distinct_locations_7day
)
FROM build_daily_features f
JOIN (
    SELECT user_id, date,
           abs(earliest_login_hour - avg(earliest_login_hour) OVER habit) AS gap,
           sum(usb_count) OVER last_week AS usb_sessions,
           len(list_distinct(flatten(list(locations) OVER last_week))) AS places
    FROM daily_profile
    WINDOW habit AS (PARTITION BY user_id ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING),
           last_week AS (PARTITION BY user_id ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
) c USING (user_id, date)
