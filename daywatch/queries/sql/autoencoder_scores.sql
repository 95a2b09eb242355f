-- The rows of `unscored`, which the including file defines, with their errors, scores and level.
WITH model AS (
    SELECT * FROM risk_models WHERE model_type = 'autoencoder'
), scaled AS MATERIALIZED (
    SELECT u.*,
           [(MAP {'login_hour_deviation': login_hour_deviation, 'data_transfer_zscore': data_transfer_zscore,
                  'is_weekend_access': is_weekend_access, 'files_outside_role_pct': files_outside_role_pct,
                  'usb_freq_7day': usb_freq_7day, 'distinct_locations_7day': distinct_locations_7day}[feature_cols[i]]
             - scaler_mean[i]) / scaler_scale[i] FOR i IN range(1, 7)] AS x
    FROM unscored u, model
), weights AS MATERIALIZED (
    SELECT layers[1].weights AS w1, layers[2].weights AS w2, layers[3].weights AS w3, layers[4].weights AS w4,
           layers[1].bias AS b1, layers[2].bias AS b2, layers[3].bias AS b3, layers[4].bias AS b4
    FROM model
), layer1 AS MATERIALIZED (
    SELECT s.*, [greatest(0, b1[j] + list_sum([x[i] * w1[i][j] FOR i IN range(1, 7)])) FOR j IN range(1, 5)] AS h1
    FROM scaled s, weights
), layer2 AS MATERIALIZED (
    SELECT s.*, [greatest(0, b2[j] + list_sum([h1[i] * w2[i][j] FOR i IN range(1, 5)])) FOR j IN range(1, 3)] AS h2
    FROM layer1 s, weights
), layer3 AS MATERIALIZED (
    SELECT s.*, [greatest(0, b3[j] + list_sum([h2[i] * w3[i][j] FOR i IN range(1, 3)])) FOR j IN range(1, 5)] AS h3
    FROM layer2 s, weights
), errors AS MATERIALIZED (
    SELECT s.* EXCLUDE (x, h1, h2, h3),
           [pow(x[j] - b4[j] - list_sum([h3[i] * w4[i][j] FOR i IN range(1, 5)]), 2) FOR j IN range(1, 7)] AS errors
    FROM layer3 s, weights
), ungraded AS (
    SELECT *, CASE WHEN list_count(errors) = 6 THEN list_avg(errors) END AS raw_score FROM errors
)
SELECT * FROM ${graded_scores}
