-- The features and score of each `id` on its `user_id` and `date`, from the sessions that `seen`, which the
-- including file defines, pairs with it. A session's own date is `seen_date`.
WITH days AS (
    SELECT id, user_id, date, date - seen_date AS age, coalesce(sum(volume_mb), 0) AS total,
           min(login_hour) AS earliest, sum(usb) AS usb, sum(file_accessed) AS files, sum(outside_access) AS outside,
           list(DISTINCT CASE WHEN date - seen_date BETWEEN 0 AND 6 THEN login_location END) AS places
    FROM seen
    GROUP BY id, user_id, date, seen_date
), unscored AS (
    SELECT id, user_id, date,
           12 - abs(12 - abs(max(earliest) FILTER (age = 0) - avg(earliest) FILTER (age BETWEEN 0 AND 29)))
               AS login_hour_deviation,
           (max(total) FILTER (age = 0) - avg(total)) / (stddev_samp(total) + 1e-5) AS data_transfer_zscore,
           CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend_access,
           coalesce(max(outside / nullif(files, 0)) FILTER (age = 0), 0) AS files_outside_role_pct,
           CAST(sum(usb) FILTER (age BETWEEN 0 AND 6) AS BIGINT) AS usb_freq_7day,
           CAST(len(list_distinct(flatten(list(places)))) AS INTEGER) AS distinct_locations_7day
    FROM days
    GROUP BY id, user_id, date
)
SELECT * EXCLUDE (errors, raw_score) FROM ${autoencoder_scores}
