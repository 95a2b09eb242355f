"""Tests for model training: held-out accuracy, reproducibility and persistence."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from daywatch import schemas
from daywatch.models import autoencoder_training, store
from daywatch.models.autoencoder_training import TrainingSettings, fit_autoencoder
from daywatch.models.evaluation import compare_models
from daywatch.models.forest import fit_isolation_forest
from daywatch.models.kernels import (
    run_adam_steps,
    iter_blocks,
    total_reconstruction_error,
    tree_to_arrays,
)
from daywatch.models.pca import fit_principal_plane
from daywatch.models.scaling import Scaler
from daywatch.models.scoring import Calibration
from daywatch.models.splitting import stratified_split
from daywatch.models.store import load_model, load_scaler, save_model, save_scaler
from daywatch.operators.features import build_daily_features
from daywatch.plans import rebuild as rebuilding
from daywatch.plans.features import build_features
from daywatch.plans.training import find_anomalous_sessions, train_and_select
from daywatch.queries import training
from daywatch.queries.sql import build_statement
from daywatch.schemas import FEATURE_NAMES
from daywatch.sources.features_table import read_features
from daywatch.sources.tables import read_activity, write_table
from tests.comparing import assert_same_rows, exact_auc, run_sql
from tests.failing import Stopped, stop_at
from tests.made_up import make_sessions_with_threats, make_small_catalog, write_parquet


def stored_features(spark, data_dir: str, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("features"))
    build_features(
        spark,
        f"{data_dir}/activity_log.parquet",
        f"{data_dir}/file_catalog.parquet",
        path,
    )
    return path


@pytest.fixture(scope="module")
def sample_features(spark, sample_dir, tmp_path_factory) -> str:
    return stored_features(spark, sample_dir, tmp_path_factory)


@pytest.fixture(scope="module")
def split(spark, sample_features):
    return stratified_split(read_features(spark, sample_features))


@pytest.fixture(scope="module")
def odd_split(spark, odd_dir, tmp_path_factory):
    return stratified_split(
        read_features(spark, stored_features(spark, odd_dir, tmp_path_factory))
    )


def test_split_is_unbiased_and_independent_of_partitioning(split):
    assert_same_rows(
        stratified_split(split.days.drop("split").repartition(5)).days, split.days
    )
    days_pdf = split.days.toArrow().to_pandas()
    assert (
        days_pdf.split.notna()
        == days_pdf[["is_anomaly", *FEATURE_NAMES]].notna().all(axis=1)
    ).all()
    days_pdf = days_pdf[days_pdf.split.notna()]
    for column in ("user_id", "date", "data_transfer_zscore"):
        for quartile in np.array_split(
            (days_pdf.sort_values(column).split == "test").to_numpy(), 4
        ):
            assert quartile.mean() == pytest.approx(0.2, abs=0.04)


@pytest.mark.parametrize(
    "query", [training.train_isolation_forest, training.train_autoencoder]
)
def test_trained_model_meets_min_auc_on_test_set(spark, sample_dir, query):
    scored_pdf = query(spark, sample_dir).toArrow().to_pandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert exact_auc(test_pdf.is_anomaly, test_pdf.raw_score) >= 0.8


@pytest.mark.parametrize(
    "query", [training.train_isolation_forest, training.train_autoencoder]
)
def test_edge_case_scores_are_calibrated_on_training_set(
    spark, odd_dir, odd_split, query
):
    features_df = odd_split.days.select("user_id", "date", *FEATURE_NAMES)
    pdf = (
        query(spark, odd_dir)
        .join(features_df, ["user_id", "date"], "full")
        .toArrow()
        .to_pandas()
    )
    assert (pdf.raw_score.isna() == pdf[list(FEATURE_NAMES)].isna().any(axis=1)).all()
    assert (pdf.groupby(list(FEATURE_NAMES)).raw_score.nunique() == 1).all()
    low, high = pdf[pdf.split == "train"].raw_score.quantile([0, 0.95])
    np.testing.assert_allclose(
        pdf.risk_score,
        (100 * (pdf.raw_score - low) / (high - low)).clip(0, 100),
        atol=1e-9,
    )


def test_trees_are_well_formed_distinct_and_deterministic(split, odd_split):
    forest = fit_isolation_forest(split.train)
    assert forest == fit_isolation_forest(split.train.repartition(3))
    assert len({tree[0]["threshold"] for tree in forest.trees}) == 100
    for tree in forest.trees:
        assert (
            tree[0]["n_samples"]
            == sum(node["n_samples"] for node in tree if "feature" not in node)
            == 256
        )
        assert tree_to_arrays(tree)[-1] <= 8

    small_df = odd_split.train.where("user_id = 'steady'")
    assert {
        tree[0]["n_samples"] for tree in fit_isolation_forest(small_df, trees=3).trees
    } == {small_df.count()}


def test_trees_get_full_sample_size_after_downsampling(split):
    forest = fit_isolation_forest(split.train, trees=4, sample_size=64)
    assert [tree[0]["n_samples"] for tree in forest.trees] == [64] * 4


def test_training_history_shows_loss_reduction(spark, sample_dir, split):
    history = sorted(training.autoencoder_training_history(spark, sample_dir).collect())
    normal_pdf = (
        Scaler.fit(split.train)
        .transform(split.train.where("is_anomaly = 0"))
        .toArrow()
        .to_pandas()
    )
    assert [row.epoch for row in history] == list(range(1, 71))
    assert {row[1:3] for row in history} == {
        (len(normal_pdf) * 9 // 10, len(normal_pdf) - len(normal_pdf) * 9 // 10)
    }
    assert history[-1].train_loss < min(
        history[0].train_loss, 0.9 * normal_pdf[list(FEATURE_NAMES)].var().mean()
    )


def test_resuming_from_checkpoint_yields_same_weights_and_losses(
    split, tmp_path, monkeypatch, configure
):
    settings = TrainingSettings(epochs=6, epochs_per_stage=2)
    baseline = fit_autoencoder(split.train, settings)
    with stop_at(autoencoder_training, "_run_stage", call=3), pytest.raises(Stopped):
        fit_autoencoder(split.train, settings, str(tmp_path))

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 77})
    monkeypatch.delattr(autoencoder_training, "_initial_progress")
    resumed = fit_autoencoder(split.train.repartition(3), settings, str(tmp_path))
    assert (resumed.autoencoder.layers, resumed.history) == (
        baseline.autoencoder.layers,
        baseline.history,
    )

    last = resumed.history[-1]
    scored_df = resumed.autoencoder.with_raw_score(split.train.where("is_anomaly = 0"))
    total_loss = (
        last["train_loss"] * last["fit_rows"]
        + last["validation_loss"] * last["validation_rows"]
    )
    assert total_loss == pytest.approx(
        scored_df.selectExpr("sum(raw_score)").first()[0], rel=1e-4
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    widths = [6, 4, 2, 4, 6]
    rows = rng.normal(size=(20, 6))
    weights = rng.normal(size=80)
    numerical_gradients = [
        (
            total_reconstruction_error(weights + step, widths, rows)
            - total_reconstruction_error(weights - step, widths, rows)
        )
        / (2e-6 * len(rows))
        for step in np.eye(80) * 1e-6
    ]
    state = np.vstack([weights, np.zeros((3, 80))])
    run_adam_steps(state, widths, [rows], learning_rate=0.01)
    np.testing.assert_allclose(state[1] * 10, numerical_gradients, atol=1e-6)


def test_blocks_are_independent_of_batch_boundaries():
    rows = np.column_stack([np.arange(23), np.arange(23) // 10])
    for boundaries in ([], [1, 2, 20], [10, 10]):
        blocks = [
            list(block.ravel()) for block in iter_blocks(np.split(rows, boundaries))
        ]
        assert blocks == [list(rows[start : start + 10, 0]) for start in (0, 10, 20)]


@pytest.mark.parametrize("blocks", [1, 4])
def test_each_block_runs_one_optimizer_step_per_32_rows(spark, split, tmp_path, blocks):
    settings = TrainingSettings(
        epochs=1,
        epochs_per_stage=1,
        block_rows=math.ceil(split.train_counts.normal / blocks),
    )
    (epoch,) = fit_autoencoder(split.train, settings, str(tmp_path)).history
    steps = spark.read.parquet(str(*tmp_path.glob("*/epoch=1"))).first().state[-1][0]
    assert epoch["fit_rows"] > 2048
    assert steps == pytest.approx(
        math.ceil(epoch["fit_rows"] / blocks / 32), abs=1e-9 if blocks == 1 else 1
    )


def test_history_has_zero_counts_and_null_losses_without_normal_rows(odd_split):
    history = fit_autoencoder(odd_split.train.where("is_anomaly = 1")).history
    assert [tuple(epoch.values()) for epoch in history] == [
        (epoch, 0, 0, None, None) for epoch in range(1, 71)
    ]


def test_session_scoring_ignores_labels_and_saves_model(spark, sample_dir, tmp_path):
    unlabelled_df = read_activity(
        spark, f"{sample_dir}/activity_log.parquet"
    ).withColumn("is_anomaly", lit(0))
    write_table(unlabelled_df.repartition(3), f"{tmp_path}/log")
    unlabelled_scores_df = find_anomalous_sessions(
        spark, f"{tmp_path}/log", f"{tmp_path}/model", f"{tmp_path}/scored"
    )
    actual_df = training.find_anomalous_sessions(spark, sample_dir)
    assert_same_rows(
        unlabelled_scores_df.drop("is_anomaly"), actual_df.drop("is_anomaly")
    )
    assert_same_rows(
        load_model(spark, f"{tmp_path}/model")
        .score(actual_df, rounded=False)
        .drop("risk_level"),
        actual_df,
    )

    select_sql = """SELECT log_id, (login_hour IN (23, 0, 1, 2, 3))::INT AS is_odd_hour,
                       log10(if(volume_mb > 0, volume_mb, NULL)) AS log_data_transferred, session_duration_mins"""
    expected = run_sql(
        f"{select_sql} FROM ({build_statement('measured_sessions')})", sample_dir
    )
    assert_same_rows(actual_df.select(expected.column_names), expected)
    sessions_pdf = actual_df.toArrow().to_pandas()
    assert (
        sessions_pdf.raw_score.isna()
        == sessions_pdf[expected.column_names].isna().any(axis=1)
    ).all()
    scored_pdf = sessions_pdf.dropna(subset="raw_score")
    assert exact_auc(scored_pdf.is_anomaly, scored_pdf.raw_score) >= 0.9


def test_best_model_is_saved_and_reproduces_reported_metrics(
    spark, sample_features, split, tmp_path
):
    results = train_and_select(spark, sample_features, str(tmp_path)).collect()
    assert all(row.roc_auc >= 0.8 and row.f1 >= 0.45 for row in results)
    (best_result,) = [row for row in results if row.selected]
    assert best_result.f1 == max(row.f1 for row in results)

    model = load_model(spark, str(tmp_path))
    test_pdf = model.score(split.test, rounded=False).toArrow().to_pandas()
    predicted = test_pdf.risk_score >= test_pdf.risk_score.quantile(
        1 - best_result.contamination
    )
    assert (model.model_type, split.train.count(), len(test_pdf)) == best_result[:3]
    assert best_result.precision == pytest.approx(test_pdf.is_anomaly[predicted].mean())
    assert best_result.recall == pytest.approx(
        predicted[test_pdf.is_anomaly == 1].mean()
    )
    assert best_result.roc_auc == pytest.approx(
        exact_auc(test_pdf.is_anomaly, test_pdf.risk_score)
    )


@pytest.mark.parametrize("seed", [42, 1, 2])
def test_obvious_threats_are_detected_across_seeds(spark, tmp_path, seed):
    log_path = write_parquet(
        tmp_path / "log.parquet", make_sessions_with_threats(), schemas.ACTIVITY_LOG
    )
    write_table(
        build_daily_features(read_activity(spark, log_path), make_small_catalog(spark)),
        f"{tmp_path}/features",
    )
    results_df = train_and_select(
        spark, f"{tmp_path}/features", f"{tmp_path}/model", seed
    )
    best_result = results_df.where("selected").first()
    assert best_result.roc_auc >= 0.94 and best_result.f1 >= 0.78


def test_tie_selects_isolation_forest_and_single_class_auc_is_null(spark):
    scores_df = spark.range(5).selectExpr(
        "explode(array('autoencoder', 'isolation_forest')) AS model_type",
        "double(id) AS risk_score",
        "0 AS is_anomaly",
    )
    metrics = sorted(
        compare_models(scores_df)
        .select("model_type", "f1", "roc_auc", "selected")
        .collect()
    )
    assert metrics == [
        ("autoencoder", 0.0, None, False),
        ("isolation_forest", 0.0, None, True),
    ]


def test_resumed_rebuild_skips_completed_stages(spark, sample_dir, tmp_path):
    paths = (
        f"{sample_dir}/activity_log.parquet",
        f"{sample_dir}/file_catalog.parquet",
        str(tmp_path),
    )
    with stop_at(rebuilding, "score_features"), pytest.raises(Stopped):
        rebuilding.rebuild(spark, *paths)
    with stop_at(rebuilding, "build_features"), stop_at(rebuilding, "train_and_select"):
        scored_pdf = (
            rebuilding.rebuild(spark, *paths)
            .where("risk_score IS NOT NULL")
            .toArrow()
            .to_pandas()
        )
    assert 0.04 <= (scored_pdf.risk_score == 100).mean() <= 0.07
    assert exact_auc(scored_pdf.is_anomaly, scored_pdf.risk_score) >= 0.8


def test_rebuild_keeps_all_edge_case_rows_and_marks_null_scores_high_risk(
    spark, odd_dir, odd_split
):
    scored_pdf = training.rebuild_train_and_score(spark, odd_dir).toArrow().to_pandas()
    assert (len(scored_pdf), scored_pdf.model_type.nunique()) == (
        odd_split.days.count(),
        1,
    )
    assert set(scored_pdf.risk_level[scored_pdf.risk_score.isna()]) == {"High"}


def test_models_round_trip_and_interrupted_save_keeps_previous_model(
    spark, sample_dir, tmp_path
):
    autoencoder, forest = (
        load_model(spark, sample_dir, model_type)
        for model_type in ("autoencoder", "isolation_forest")
    )
    save_model(spark, autoencoder, str(tmp_path))
    with stop_at(store, "write_table", call=2), pytest.raises(Stopped):
        save_model(spark, forest, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == autoencoder
    save_model(spark, forest, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == forest


def test_scoring_uses_stored_feature_order(spark, sample_dir, odd_split):
    forest = load_model(spark, sample_dir, "isolation_forest").detector
    trees = [
        [
            {**node, "feature": 5 - node["feature"]} if "feature" in node else node
            for node in tree
        ]
        for tree in forest.trees
    ]
    reordered_forest = replace(
        forest, feature_cols=forest.feature_cols[::-1], trees=tuple(trees)
    )
    assert_same_rows(
        reordered_forest.with_raw_score(odd_split.days),
        forest.with_raw_score(odd_split.days),
    )


def test_scaler_and_calibration_handle_constant_inputs(spark, tmp_path):
    constant_df = spark.range(1000, numPartitions=7).selectExpr(
        "0.1D AS steady", "double(NULL) AS absent", "0.3D AS raw_score"
    )
    scaler = Scaler.fit(constant_df, ["steady", "absent"])
    save_scaler(spark, scaler, str(tmp_path))
    assert (
        scaler
        == load_scaler(spark, str(tmp_path))
        == Scaler(("steady", "absent"), (0.1, 0.0), (1.0, 1.0))
    )
    assert Calibration.fit(constant_df).grade(constant_df).select(
        "risk_score", "risk_level"
    ).first() == (0.0, "Low")


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_pca_reconstruction_error_matches_numpy_svd(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    days_pdf = (
        run_sql(build_statement("build_daily_features"), data_dir)
        .to_pandas()
        .sort_values(["user_id", "date"])
    )
    features_pdf = days_pdf[list(FEATURE_NAMES)]
    scaled_pdf = (
        features_pdf - features_pdf.dropna().mean()
    ) / features_pdf.dropna().std(ddof=0)
    normal_pdf = scaled_pdf[days_pdf.is_anomaly == 0].dropna()
    components = np.linalg.svd(normal_pdf - normal_pdf.mean(), full_matrices=False).Vh[
        :2
    ]
    centred = (scaled_pdf - normal_pdf.mean()).to_numpy()

    actual_pdf = (
        training.pca_reconstruction_scores(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["user_id", "date"])
    )
    np.testing.assert_allclose(
        actual_pdf.raw_score,
        np.square(centred - centred @ components.T @ components).mean(axis=1),
        atol=1e-9,
    )


def test_pca_scores_are_null_with_only_two_normal_rows(odd_split):
    df = odd_split.days.where("user_id = 'steady'").orderBy("date").limit(2)
    assert [
        row.raw_score for row in fit_principal_plane(df).with_raw_score(df).collect()
    ] == [None, None]
