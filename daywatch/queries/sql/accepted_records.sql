SELECT DISTINCT *
FROM live_activity
WHERE COLUMNS(*) IS NOT NULL
  AND isfinite(data_transferred_mb) AND regexp_full_match(login_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
