SELECT user_id, date, count(*) AS sessions, sum(volume_mb) AS total_mb, CAST(sum(usb) AS BIGINT) AS usb_count,
       CAST(sum(file_accessed) AS BIGINT) AS file_accesses, CAST(sum(outside_access) AS BIGINT) AS outside_accesses,
       min(login_hour) AS earliest_login_hour, CAST(count(DISTINCT login_location) AS INTEGER) AS distinct_locations
FROM flagged_records
WHERE epoch_us(received_at) < epoch_us(date + 2)
GROUP BY user_id, date
