SELECT measure, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM unnest(['login_hour', 'session_duration_mins']) AS described(measure)
LEFT JOIN session_values USING (measure)
GROUP BY measure
