SELECT user_id, window_start, window_start + 6 AS window_end, count(*) AS sessions,
       sum(data_transferred_mb) AS total_mb, count(*) FILTER (usb_connected) AS usb_freq_7day,
       CAST(count(DISTINCT login_location) AS INTEGER) AS distinct_locations_7day
FROM (SELECT *, date - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM accepted_records)
GROUP BY user_id, window_start
