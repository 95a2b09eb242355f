"""Tests that sketch estimates stay within their documented error bounds compared with exact results."""

import numpy as np
import pytest

from daywatch.operators import sketches
from daywatch.queries import evaluation, exploration
from daywatch.queries.sql import build_statement
from tests.comparing import exact_auc, run_sql


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def scores(data_dir):
    weekly_sql = f"SELECT *, CAST(date_trunc('week', date) AS DATE) AS week_start FROM ({build_statement('labelled_scores')})"
    return run_sql(weekly_sql, data_dir).to_pandas()


def assert_within_rank_error(
    estimate: float, values: np.ndarray, quantile: float
) -> None:
    assert values.min() - 1e-9 <= estimate <= values.max() + 1e-9
    assert (values < estimate - 1e-9).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (quantile - 0.001) * len(values) - 1


def test_session_quantiles(spark, data_dir):
    groups = (
        run_sql(build_statement("session_values"), data_dir)
        .to_pandas()
        .dropna()
        .groupby(["measure", "is_anomaly"])
    )
    rows = exploration.approx_session_quantiles(spark, data_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 20
    for row in rows:
        values = groups.get_group((row.measure, row.is_anomaly))["value"].to_numpy()
        assert row.value_count == len(values)
        assert_within_rank_error(row.estimate, values, row.percentile / 100)


def test_weekly_distinct_counts(spark, data_dir):
    exact = run_sql(
        """SELECT d.department, d.date, count(*), count(DISTINCT user_id), count(DISTINCT login_location),
                  count(DISTINCT ip_address)
           FROM (SELECT DISTINCT department, date FROM activity_log) d
           JOIN activity_log s ON s.department = d.department AND s.date BETWEEN d.date - 6 AND d.date
           GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    estimated = sorted(exploration.approx_weekly_distincts(spark, data_dir).collect())
    for row, expected in zip(
        estimated, (tuple(row.values()) for row in exact.to_pylist()), strict=True
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05)


def test_score_cutoffs(spark, data_dir, scores):
    rows = evaluation.approx_score_cutoffs(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 4
    for row in rows:
        model_scores = scores[scores.model_type == row.model_type]
        assert row.user_days == len(model_scores)
        assert row.probability == pytest.approx(
            0.95 if row.cutoff == "cap" else 1 - model_scores.is_anomaly.mean()
        )
        assert_within_rank_error(
            row.estimate, model_scores.raw_score.to_numpy(), row.probability
        )


def test_weekly_roc_auc(spark, data_dir, scores):
    weekly_groups = scores.groupby(["model_type", "week_start"])
    rows = evaluation.approx_roc_auc(spark, data_dir).collect()
    assert len(rows) == len(weekly_groups)
    for row in rows:
        week_scores = weekly_groups.get_group((row.model_type, row.week_start))
        assert (row.anomalous_days, row.normal_days) == (
            sum(week_scores.is_anomaly == 1),
            sum(week_scores.is_anomaly == 0),
        )
        assert row.roc_auc == pytest.approx(
            exact_auc(week_scores.is_anomaly, week_scores.raw_score), abs=0.002
        )


def test_roc_auc_handles_tied_scores_and_single_class(spark):
    scores_df = spark.range(90_000).selectExpr(
        "id % 3 AS week",
        "int(id % 3 > 0 AND id % 7 = 0) AS is_anomaly",
        "double(pmod(hash(id), IF(id % 3 = 1, 3, 50000)) * IF(id % 7 = 0, 2, 1)) AS raw_score",
    )
    weekly_groups = scores_df.toArrow().to_pandas().groupby("week")
    exact = {
        week: exact_auc(rows.is_anomaly, rows.raw_score) for week, rows in weekly_groups
    }
    estimated = {
        row.week: row.roc_auc for row in sketches.roc_auc(scores_df, ["week"]).collect()
    }
    assert exact[0] is None and estimated == pytest.approx(exact, abs=0.002)
