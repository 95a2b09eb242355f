WITH used AS (SELECT * FROM score_daily_risk WHERE is_anomaly IS NOT NULL AND risk_score IS NOT NULL)
SELECT DISTINCT risk_score AS threshold,
       count(*) FILTER (is_anomaly = 1) OVER flagged AS true_positives,
       count(*) FILTER (is_anomaly = 0) OVER flagged AS false_positives,
       true_positives / nullif(sum(is_anomaly) OVER (), 0) AS true_positive_rate,
       false_positives / nullif(sum(1 - is_anomaly) OVER (), 0) AS false_positive_rate,
       true_positives / count(*) OVER flagged AS "precision"
FROM used
WINDOW flagged AS (ORDER BY risk_score DESC)
