"""Exact distributions of session measures: summary statistics, box plots and histograms.

`labelled` is always the output of `summaries.select_labelled_sessions`, optionally pre-aggregated by volume.
"""

from pyspark.sql import DataFrame

from daywatch.functions.sql import columns, literal, aliased_exprs
from daywatch.operators.quantiles import exact_quantiles
from daywatch.operators.summaries import (
    LABEL_COUNT_AGGS,
    select_session_measures,
    unpivot_measures,
)
from daywatch.workspace import materialize

QUARTILES = (0.25, 0.5, 0.75)
WHISKER_IQR_MULTIPLIER = 1.5
# Values this close to an IQR fence count as inside it, to allow for floating-point rounding.
FENCE_TOLERANCE = 1e-9


def describe(df: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each measure.

    Nulls are ignored. The input is scanned once to count value frequencies, from which all statistics are derived.
    """
    value_counts = materialize(
        unpivot_measures(df, measures)
        .filter("value IS NOT NULL")
        .groupBy("measure", "value")
        .count()
    )
    quartiles = exact_quantiles(
        value_counts, "value", QUARTILES, by="measure", weight="count"
    )

    def build_stats_sql(measure: str) -> str:
        q25, q50, q75 = (
            f"double({literal(q)})" for q in quartiles.get(measure, [None] * 3)
        )
        filter_sql = f"FILTER (WHERE measure = '{measure}')"
        # Compute moments about the median, which is always within one standard deviation of the mean.
        n, sum_diff, sum_sq_diff = (
            f"sum(count * pow(value - {q50}, {power})) {filter_sql}"
            for power in range(3)
        )
        return f"""struct('{measure}' AS measure, coalesce(sum(count) {filter_sql}, 0) AS value_count,
                          {q50} + {sum_diff} / {n} AS mean,
                          sqrt(try_divide({sum_sq_diff} - {sum_diff} * {sum_diff} / {n}, {n} - 1)) AS std,
                          min(value) {filter_sql} AS min, {q25} AS q25, {q50} AS q50, {q75} AS q75, max(value) {filter_sql} AS max)"""

    stats = value_counts.selectExpr(
        f"array({', '.join(map(build_stats_sql, measures))}) AS descriptions"
    )
    return stats.selectExpr("inline(descriptions)")


def describe_sessions(activity: DataFrame) -> DataFrame:
    """Return summary statistics for login hour and session duration."""
    return describe(
        select_session_measures(activity), ("login_hour", "session_duration_mins")
    )


def volume_box_stats(labelled: DataFrame) -> DataFrame:
    """Return box plot statistics of volume per label. Whiskers end at the most extreme values within the IQR fences."""
    volumes = labelled.filter("volume_mb IS NOT NULL")
    quartiles = exact_quantiles(
        volumes, "volume_mb", QUARTILES, by="is_anomaly", weight="sessions"
    )
    normal, anomalous = (quartiles.get(label, [None] * 3) for label in (0, 1))
    q1, median, q3 = (
        f"double(IF(is_anomaly = 0, {literal(a)}, {literal(b)}))"
        for a, b in zip(normal, anomalous)
    )
    fence_offset = f"({literal(WHISKER_IQR_MULTIPLIER)} * ({q3} - {q1}) + {literal(FENCE_TOLERANCE)})"
    return (
        volumes.withColumns(
            columns(
                inside=f"volume_mb BETWEEN {q1} - {fence_offset} AND {q3} + {fence_offset}"
            )
        )
        .groupBy("is_anomaly")
        .agg(
            *aliased_exprs(
                sessions="sum(sessions)",
                q1=q1,
                median=median,
                q3=q3,
                whisker_low="min(volume_mb) FILTER (WHERE inside)",
                whisker_high="max(volume_mb) FILTER (WHERE inside)",
                outliers="sum(IF(inside, 0, sessions))",
            )
        )
    )


def volume_log_histogram(labelled: DataFrame, bins: int = 50) -> DataFrame:
    """Count normal and anomalous sessions in log-spaced volume bins, using positive volumes only."""
    volumes = labelled.filter("volume_mb > 0")
    log_min, log_max = volumes.selectExpr(
        "log10(min(volume_mb))", "log10(max(volume_mb))"
    ).first()
    start, span = (
        (literal(0.0), literal(0.0))
        if log_min is None
        else (literal(log_min), literal(log_max - log_min))
    )

    bin_expr = f"least(int(coalesce(try_divide((log10(volume_mb) - {start}) * {bins}, {span}), 0)) + 1, {bins})"
    counts = volumes.groupBy(*aliased_exprs(bin=bin_expr)).agg(
        *aliased_exprs(**LABEL_COUNT_AGGS)
    )
    edges = labelled.sparkSession.range(
        0 if log_min is None else bins, numPartitions=1
    ).selectExpr(
        "int(id + 1) AS bin",
        f"pow(10, {start} + {span} * id / {bins}) AS lower_mb",
        f"pow(10, {start} + {span} * (id + 1) / {bins}) AS upper_mb",
    )
    return edges.join(counts, "bin", "left").fillna(0)
