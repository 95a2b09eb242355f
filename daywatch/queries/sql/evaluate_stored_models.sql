WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_type ORDER BY risk_score)
              + (count(*) OVER (PARTITION BY model_type, risk_score) - 1) / 2 AS mid_rank
    FROM flag_by_contamination
), measured AS (
    SELECT model_type,
           count(*) FILTER (predicted = 1 AND is_anomaly = 1) AS true_positives,
           count(*) FILTER (predicted = 1 AND is_anomaly = 0) AS false_positives,
           count(*) FILTER (predicted = 0 AND is_anomaly = 1) AS false_negatives,
           count(*) FILTER (predicted = 0 AND is_anomaly = 0) AS true_negatives,
           coalesce(true_positives / nullif(sum(predicted), 0), 0) AS "precision",
           coalesce(true_positives / nullif(sum(is_anomaly), 0), 0) AS recall,
           coalesce(2 * true_positives / nullif(sum(predicted + is_anomaly), 0), 0) AS f1,
           (sum(mid_rank * is_anomaly) - sum(is_anomaly) * (sum(is_anomaly) + 1) / 2)
               / nullif(sum(is_anomaly) * sum(1 - is_anomaly), 0) AS roc_auc
    FROM ranked
    GROUP BY model_type
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, model_type DESC) = 1 AS selected FROM measured
