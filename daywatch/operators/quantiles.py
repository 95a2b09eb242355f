"""Exact order statistics without sorting or shuffling the values.

Spark's exact `percentile` collects a group's distinct values in one task. This module instead builds
a histogram with logarithmic bins, then rescans to split only the bins containing a target rank into
about a thousand sub-bins. Any input converges in a few scans, each returning a histogram of bounded size.
Intended for low-cardinality groups, such as labels or model types. Values must be finite or null.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from daywatch.functions.sql import literal, aliased_exprs

BINS_PER_DOUBLING = 32
SUBDIVISIONS = 1024


@dataclass(frozen=True)
class OrderStatistics:
    """A group's value count and its values at the requested zero-based ranks."""

    count: int
    values: dict[int, float]


@dataclass(frozen=True)
class _Bin:
    """A histogram bin covering a group's values from `low` to `high`, with ranks `first` to `last`."""

    group: Hashable
    low: float
    high: float
    first: int
    last: int

    def value_at(self, rank: int) -> float | None:
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.last else None


def _compute_histograms(
    values_df: DataFrame, part: str, bin_number: str
) -> dict[Hashable, list[tuple[float, float, int]]]:
    """Return a histogram for each value of `part`, as (min, max, count) bins in ascending order."""
    bins_df = (
        values_df.selectExpr("*", f"{part} AS part")
        .groupBy("part", *aliased_exprs(sign="signum(value)", bin_number=bin_number))
        .agg(*aliased_exprs(low="min(value)", high="max(value)", size="sum(weight)"))
    )
    histograms = defaultdict(list)
    for row in bins_df.collect():
        histograms[row.part].append((row.low, row.high, row.size))
    return {key: sorted(histogram) for key, histogram in histograms.items()}


def _rank_bins(
    group: Hashable, histogram: Iterable[tuple[float, float, int]], start_rank: int
) -> Iterable[_Bin]:
    for low, high, size in histogram:
        yield _Bin(group, low, high, start_rank, start_rank + size - 1)
        start_rank += size


def _subdivide_bins(values_df: DataFrame, bins: Sequence[_Bin]) -> list[_Bin]:
    bin_predicates = [
        f"group <=> {literal(b.group)} AND value BETWEEN {literal(b.low)} AND {literal(b.high)}"
        for b in bins
    ]
    normalized_exprs = [
        f"(value - {literal(b.low)}) / {literal(b.high - b.low)}" for b in bins
    ]
    histograms = _compute_histograms(
        values_df.filter(" OR ".join(bin_predicates)),
        part=f"CASE {' '.join(f'WHEN {predicate} THEN {i}' for i, predicate in enumerate(bin_predicates))} END",
        bin_number=f"floor({SUBDIVISIONS} * CASE part "
        f"{' '.join(f'WHEN {i} THEN {expr}' for i, expr in enumerate(normalized_exprs))} END)",
    )
    return [
        sub_bin
        for i, b in enumerate(bins)
        for sub_bin in _rank_bins(b.group, histograms[i], b.first)
    ]


def compute_order_statistics(
    df: DataFrame,
    value_expr: str,
    ranks_fn: Callable[[int], Iterable[int]],
    by: str | None = None,
    weight: str = "1L",
) -> dict[Hashable, OrderStatistics]:
    """Compute each group's values at the ranks that `ranks_fn` returns for the group's size.

    The result is keyed by the value of `by` (None if ungrouped) and omits groups with no non-null values.
    Each row counts `weight` times. The input is scanned more than once, so materialize it
    if it is expensive to compute or its sums are non-deterministic.
    """
    values_df = df.selectExpr(
        f"{by or 'int(NULL)'} AS group", f"{value_expr} AS value", f"{weight} AS weight"
    )
    values_df = values_df.filter("value IS NOT NULL")
    coarse_histograms = _compute_histograms(
        values_df, "group", f"floor({BINS_PER_DOUBLING} * log2(abs(double(value))))"
    )
    stats_by_group = {
        group: OrderStatistics(sum(size for *_, size in histogram), {})
        for group, histogram in coarse_histograms.items()
    }
    target_ranks = {
        group: set(ranks_fn(stats.count)) for group, stats in stats_by_group.items()
    }

    bins = [
        b
        for group, histogram in coarse_histograms.items()
        for b in _rank_bins(group, histogram, 0)
    ]
    while bins:
        unresolved_bins = []
        for b in bins:
            values_by_rank = {
                rank: b.value_at(rank)
                for rank in target_ranks[b.group]
                if b.first <= rank <= b.last
            }
            if None in values_by_rank.values():
                unresolved_bins.append(b)
            else:
                stats_by_group[b.group].values.update(values_by_rank)
        bins = _subdivide_bins(values_df, unresolved_bins) if unresolved_bins else []
    return stats_by_group


def exact_quantiles(
    df: DataFrame,
    value_expr: str,
    probabilities: Sequence[float],
    by: str | None = None,
    weight: str = "1L",
) -> dict[Hashable, list[float]]:
    """Compute each group's quantiles, interpolating linearly at position p * (n - 1) of the sorted values."""

    def get_bounding_ranks(count: int) -> list[int]:
        return [
            round_fn(p * (count - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(stats: OrderStatistics, probability: float) -> float:
        position = probability * (stats.count - 1)
        lower = stats.values[math.floor(position)]
        upper = stats.values[math.ceil(position)]
        return float(lower + (upper - lower) * (position - math.floor(position)))

    stats_by_group = compute_order_statistics(
        df, value_expr, get_bounding_ranks, by, weight
    )
    return {
        group: [interpolate(stats, p) for p in probabilities]
        for group, stats in stats_by_group.items()
    }
