WITH activity_log AS (SELECT * FROM grown_log)
SELECT * FROM ${build_daily_features}
