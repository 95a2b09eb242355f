WITH sorted AS (
    SELECT model_type, list_sort(list(risk_score)) AS scores, (1 - avg(is_anomaly)) * (count(*) - 1) AS place
    FROM labelled_scores
    GROUP BY model_type
), thresholds AS (
    SELECT model_type, scores[CAST(floor(place) AS BIGINT) + 1] AS below,
           below + (scores[CAST(ceil(place) AS BIGINT) + 1] - below) * (place - floor(place)) AS threshold
    FROM sorted
)
SELECT model_type, user_id, date, is_anomaly, risk_score, threshold,
       CAST(risk_score >= threshold AS INTEGER) AS predicted
FROM labelled_scores JOIN thresholds USING (model_type)
