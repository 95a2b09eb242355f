-- The rows of `ungraded` on the risk scale of `model`, both of which the including file defines.
SELECT * EXCLUDE (risk),
       CASE WHEN risk < 0 THEN 0 WHEN risk > 100 THEN 100 ELSE round_even(risk, 2) END AS risk_score,
       CASE WHEN risk < 40 THEN 'Low' WHEN risk <= 70 THEN 'Medium' ELSE 'High' END AS risk_level
FROM (SELECT u.*, 100 * (raw_score - score_min) / (score_max - score_min) AS risk FROM ungraded u, model)
