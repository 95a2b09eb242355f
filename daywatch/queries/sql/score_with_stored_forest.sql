WITH RECURSIVE model AS (
    SELECT * FROM risk_models WHERE model_type = 'isolation_forest'
), tree_nodes AS MATERIALIZED (
    SELECT *, CASE WHEN n_samples <= 2 THEN n_samples - 1
                   ELSE 2 * (ln(greatest(n_samples - 1, 1)) + 0.5772156649) - 2 * (n_samples - 1) / n_samples END AS c
    FROM (SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true) FROM forest_trees)
), inputs AS MATERIALIZED (
    SELECT user_id, date, list(value ORDER BY list_position(feature_cols, feature)) AS x
    FROM feature_values, model
    GROUP BY user_id, date
), walk AS (
    SELECT user_id, date, x, tree_id, 0 AS node, 0 AS splits FROM inputs, forest_trees WHERE list_count(x) = 6
    UNION ALL
    SELECT user_id, date, x, tree_id, CASE WHEN x[feature + 1] <= threshold THEN left_child ELSE right_child END,
           splits + 1
    FROM walk JOIN tree_nodes USING (tree_id, node)
    WHERE feature IS NOT NULL
), lengths AS (
    SELECT user_id, date, avg(splits + c) AS mean_length
    FROM walk JOIN tree_nodes USING (tree_id, node)
    WHERE feature IS NULL
    GROUP BY user_id, date
), ungraded AS (
    SELECT user_id, date, pow(2, -mean_length / (SELECT max(c) FROM tree_nodes WHERE node = 0)) AS raw_score
    FROM inputs LEFT JOIN lengths USING (user_id, date)
)
SELECT * FROM ${graded_scores}
