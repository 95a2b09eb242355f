WITH unscored AS (SELECT * FROM upsert_live_features)
SELECT * EXCLUDE (errors, raw_score) FROM ${autoencoder_scores}
