WITH split AS (
    SELECT line_id, source_file,
           [nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-3], '""', '"') ELSE f[1:-2] END, '')
            FOR f IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",][^,]*|),')] AS f
    FROM activity_csv_lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)+')
)
SELECT line_id, source_file, f[1] AS user_id, f[2] AS name, f[3] AS department, f[4] AS role,
       try_cast(f[5] AS DATE) AS date, f[6] AS login_time, f[7] AS logout_time, f[8] AS files_accessed,
       f[9] AS file_sensitivity, try_cast(f[10] AS DOUBLE) AS data_transferred_mb,
       lower(f[11]) = 'true' AS usb_connected, f[12] AS login_location, f[13] AS ip_address,
       f[14] AS application_used, try_cast(f[15] AS INTEGER) AS is_anomaly
FROM split
WHERE len(f) IN (14, 15)
  AND f[1] IS DISTINCT FROM 'user_id'
  AND (f[5] IS NULL OR regexp_full_match(f[5], '\d{4}-\d\d-\d\d') AND try_cast(f[5] AS DATE) >= DATE '0001-01-01')
  AND (f[10] IS NULL OR regexp_full_match(f[10], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                        AND isfinite(try_cast(f[10] AS DOUBLE)))
  AND (f[11] IS NULL OR lower(f[11]) IN ('true', 'false'))
  AND (f[15] IS NULL OR f[15] IN ('0', '1'))
