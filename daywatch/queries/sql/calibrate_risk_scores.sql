WITH ends AS (
    SELECT min(raw_score) AS new_min, quantile_cont(raw_score, 0.95) AS new_max FROM score_daily_risk
), risks AS (
    SELECT user_id, date, raw_score, new_min, new_max,
           CASE WHEN raw_score IS NULL THEN NULL WHEN new_min = new_max THEN 0
                ELSE 100 * (least(raw_score, new_max) - new_min) / (new_max - new_min) END AS risk
    FROM score_daily_risk, ends
)
SELECT * EXCLUDE (risk), round_even(risk, 2) AS risk_score,
       CASE WHEN risk < 40 THEN 'Low' WHEN risk <= 70 THEN 'Medium' ELSE 'High' END AS risk_level
FROM risks
