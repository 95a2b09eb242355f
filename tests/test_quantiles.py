import numpy as np
import pyarrow as pa
import pytest

from daywatch.operators.quantiles import exact_quantiles, compute_order_statistics

PROBABILITIES = [0.0, 0.25, 0.5, 0.95, 1.0]


def test_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng = np.random.default_rng(3)
    groups = {
        "heavy tail": rng.lognormal(0, 8, 5000) * rng.choice([-1, 1], 5000),
        "crowded": 1e9 + rng.random(5000) ** 6,
        "mostly copies": np.r_[np.zeros(3000), rng.normal(size=100)],
        "neighbouring doubles": 1 + np.arange(3000) * np.finfo(float).eps,
        "extremes": np.array([-1e300, -5e-324, 0.0, 5e-324, 1e-323, 1e300]),
        "one": np.array([7.0]),
    }
    names = [name for name, values in groups.items() for _ in values]
    table = pa.table(
        {
            "name": [*names, "one", "none"],
            "x": [*np.concatenate(list(groups.values())), None, None],
        }
    )
    actual = exact_quantiles(
        spark.createDataFrame(table), "x", PROBABILITIES, by="name"
    )
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=4e-16, abs=1e-323
        ), name


def test_weighted_quantiles_treat_weights_as_frequencies(spark):
    df = spark.sql("SELECT * FROM VALUES (1D, 3), (2D, 1), (10D, 2) AS t(x, copies)")
    assert exact_quantiles(df, "x", PROBABILITIES, weight="copies")[None] == list(
        np.quantile([1, 1, 1, 2, 10, 10], PROBABILITIES)
    )


def test_order_statistics_are_exact_for_integers_beyond_double_precision(spark):
    start = 2**62
    actual = compute_order_statistics(
        spark.range(start, start + 5000), "id", lambda count: [1234, count - 2]
    )[None]
    assert (actual.count, actual.values) == (
        5000,
        {1234: start + 1234, 4998: start + 4998},
    )
