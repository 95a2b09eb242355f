SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY risk_score DESC NULLS LAST, date) AS INTEGER) AS position,
       date, risk_score, risk_level, round_even(login_hour_deviation, 2) AS login_hour_deviation,
       round_even(data_transfer_zscore, 2) AS data_transfer_zscore,
       round_even(100 * files_outside_role_pct, 1) AS files_outside_percent
FROM score_daily_risk
QUALIFY position <= 8
