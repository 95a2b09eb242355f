"""Deterministic, exact-size sampling and splitting of user-days.

Each row is hashed on its user, date and the seed, and a sample consists of the rows with the smallest
hashes. Finding the cutoff hash takes a few scans and no shuffle, and the sample is independent
of row order and partitioning.
"""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from daywatch.functions.sql import columns, literal
from daywatch.operators.quantiles import compute_order_statistics
from daywatch.schemas import FEATURE_NAMES

SEED = 42
TEST_SHARE = 0.2

IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in FEATURE_NAMES)
IS_USABLE = f"is_anomaly IS NOT NULL AND {IS_COMPLETE}"


def random_hash_sql(
    salt: str, seed: int, *extra_cols: str, keys: Sequence[str] = ("user_id", "date")
) -> str:
    """Return SQL for a uniform 64-bit hash of `keys` (default: user-day). Different salts give independent hashes."""
    return f"xxhash64({', '.join([literal(salt), literal(seed), *extra_cols, *keys])})"


def build_sample_predicate(
    df: DataFrame,
    hash_expr: str,
    sample_size_fn: Callable[[int], int],
    by: str | None = None,
) -> tuple[str, dict[Hashable, int]]:
    """Return a SQL predicate selecting `sample_size_fn(n)` of each group's n rows, and the row count per group."""
    group_stats = compute_order_statistics(
        df,
        hash_expr,
        lambda n: [sample_size_fn(n) - 1] if sample_size_fn(n) else [],
        by,
    )
    predicates = [
        f"({by or 'NULL'} <=> {literal(group)} AND {hash_expr} <= {cutoff}L)"
        for group, stats in group_stats.items()
        for cutoff in stats.values.values()
    ]
    return f"({' OR '.join(predicates) or 'false'})", {
        group: stats.count for group, stats in group_stats.items()
    }


@dataclass(frozen=True)
class LabelCounts:
    normal: int
    anomalous: int

    @property
    def rows(self) -> int:
        return self.normal + self.anomalous

    @property
    def anomaly_rate(self) -> float:
        return self.anomalous / self.rows if self.rows else 0.0


@dataclass(frozen=True)
class Split:
    """A train/test split. The `split` column of `days` is `train`, `test`, or null if a label or feature is missing."""

    days: DataFrame
    train_counts: LabelCounts
    test_counts: LabelCounts

    @property
    def train(self) -> DataFrame:
        return self.days.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.days.filter("split = 'test'")


def stratified_split(
    features_df: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> Split:
    """Hold out the same fraction of each label's rows. `features_df` is scanned repeatedly, so pass a stored table."""

    def get_test_size(count: int) -> int:
        return round(count * test_fraction)

    is_test, label_counts = build_sample_predicate(
        features_df.filter(IS_USABLE),
        random_hash_sql("split", seed),
        get_test_size,
        by="is_anomaly",
    )
    totals = [label_counts.get(label, 0) for label in (0, 1)]
    return Split(
        features_df.withColumns(
            columns(
                split=f"CASE WHEN {IS_USABLE} THEN IF({is_test}, 'test', 'train') END"
            )
        ),
        train_counts=LabelCounts(*(total - get_test_size(total) for total in totals)),
        test_counts=LabelCounts(*map(get_test_size, totals)),
    )
