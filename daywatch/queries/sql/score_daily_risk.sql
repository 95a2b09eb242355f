WITH unscored AS (SELECT * FROM build_daily_features)
SELECT * EXCLUDE (errors) FROM ${autoencoder_scores}
