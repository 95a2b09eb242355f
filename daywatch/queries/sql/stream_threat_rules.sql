SELECT *
FROM (
    SELECT record_id,
           unnest([
               CASE WHEN (login_hour = 23 OR login_hour <= 3) AND volume_mb >= 600 AND confidential
                    THEN 'odd_hour_download' END,
               CASE WHEN volume_mb >= 100 AND confidential AND outside_access = 1 THEN 'outside_dept_access' END,
               CASE WHEN volume_mb >= 300 AND confidential AND login_location <> usual_location
                    THEN 'unusual_location' END,
               CASE WHEN (login_hour >= 22 OR login_hour <= 4) AND volume_mb >= 500 AND usb_connected
                    THEN 'odd_hour_usb' END,
               CASE WHEN usb_connected AND volume_mb >= 1000 AND date BETWEEN resignation_date - 7 AND resignation_date
                    THEN 'resignation_usb' END
           ]) AS scenario,
           user_id, date, files_accessed, data_transferred_mb
    FROM flagged_records LEFT JOIN usual_locations USING (user_id) LEFT JOIN employees USING (user_id)
)
WHERE scenario IS NOT NULL
