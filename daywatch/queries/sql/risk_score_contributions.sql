WITH unscored AS (SELECT * FROM build_daily_features), parts AS (
    SELECT user_id, date, unnest(feature_cols) AS feature, unnest(errors) AS squared_error,
           unnest(range(6)) AS place, list_sum(errors) AS total
    FROM ${autoencoder_scores}, risk_models
    WHERE model_type = 'autoencoder' AND risk_level = 'High' AND risk_score IS NOT NULL
)
SELECT user_id, date, feature, value AS feature_value, squared_error, squared_error / total AS share,
       CAST(row_number() OVER (PARTITION BY user_id, date ORDER BY squared_error DESC, place) AS INTEGER) AS error_rank
FROM parts JOIN feature_values USING (user_id, date, feature)
