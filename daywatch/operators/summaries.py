"""Single-pass summaries of a session log and its features."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from daywatch.functions.numeric import clip, percentage
from daywatch.functions.sql import columns, to_sql_literals, aliased_exprs
from daywatch.operators.sessions import flag_sessions, ruling_entries, with_durations
from daywatch.schemas import FEATURE_NAMES

# These aggregates expect rows weighted by a `sessions` count.
LABEL_COUNT_AGGS = {
    "normal_sessions": "sum(IF(is_anomaly = 0, sessions, 0))",
    "anomalous_sessions": "sum(IF(is_anomaly = 1, sessions, 0))",
}
COMPARED_FEATURES = tuple(name for name in FEATURE_NAMES if name != "is_weekend_access")
SESSION_MEASURES = (
    "data_transferred_mb",
    "usb_connected",
    "is_anomaly",
    "login_hour",
    "session_duration_mins",
)


def select_session_measures(activity: DataFrame) -> DataFrame:
    """Select the five numeric session measures, with null for missing or non-finite values."""
    return with_durations(flag_sessions(activity)).selectExpr(
        "volume_mb AS data_transferred_mb",
        "int(usb_connected) AS usb_connected",
        "is_anomaly",
        "login_hour",
        "session_duration_mins",
    )


def unpivot_measures(
    df: DataFrame, measures: tuple[str, ...], *id_cols: str
) -> DataFrame:
    """Unpivot the measure columns into (`measure`, `value`) rows, retaining `id_cols`."""
    pairs = ", ".join(f"'{name}', double({name})" for name in measures)
    return df.selectExpr(
        *id_cols, f"stack({len(measures)}, {pairs}) AS (measure, value)"
    )


def summarize_dataset(activity: DataFrame) -> DataFrame:
    """Return one row with the log's row count, label distribution, user count, mean volumes and USB usage."""
    return flag_sessions(activity).agg(
        *aliased_exprs(
            total_rows="count(*)",
            normal_rows="count_if(is_anomaly = 0)",
            anomalous_rows="count_if(is_anomaly = 1)",
            unlabelled_rows="count_if(is_anomaly IS NULL)",
        ),
        percentage("count_if(is_anomaly = 0)", "count(*)").alias("normal_pct"),
        percentage("count_if(is_anomaly = 1)", "count(*)").alias("anomalous_pct"),
        *aliased_exprs(
            users="count(DISTINCT user_id)",
            mean_mb="avg(volume_mb)",
            normal_mean_mb="avg(volume_mb) FILTER (WHERE is_anomaly = 0)",
            anomalous_mean_mb="avg(volume_mb) FILTER (WHERE is_anomaly = 1)",
            normal_usb="count_if(usb_connected AND is_anomaly = 0)",
            anomalous_usb="count_if(usb_connected AND is_anomaly = 1)",
        ),
    )


def select_labelled_sessions(activity: DataFrame) -> DataFrame:
    """Select labelled sessions for the per-label charts, each with a `sessions` count of 1."""
    sessions = flag_sessions(activity.filter("is_anomaly IS NOT NULL"))
    return sessions.selectExpr(
        "is_anomaly", "department", "login_hour", "volume_mb", "1L AS sessions"
    )


def count_sessions_by_label(labelled: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate session counts by label and `group_cols` for reuse across charts."""
    return labelled.groupBy("is_anomaly", *group_cols).agg(
        *aliased_exprs(sessions="sum(sessions)")
    )


def login_hour_histogram(labelled: DataFrame) -> DataFrame:
    """Count normal and anomalous logins for each of the 24 hours."""
    counts = labelled.groupBy("login_hour").agg(*aliased_exprs(**LABEL_COUNT_AGGS))
    hours = labelled.sparkSession.sql("SELECT explode(sequence(0, 23)) AS login_hour")
    return hours.join(counts, "login_hour", "left").fillna(0)


def department_anomaly_rates(labelled: DataFrame) -> DataFrame:
    """Rank departments by session anomaly rate, including the company-wide rate for comparison."""
    count_aggs = aliased_exprs(
        labelled_sessions="sum(sessions)",
        anomalous_sessions=LABEL_COUNT_AGGS["anomalous_sessions"],
    )
    counts = labelled.groupBy("department").agg(*count_aggs)
    # The unpartitioned windows are safe because there is only one row per department.
    return (
        counts.withColumns(
            columns(
                anomaly_rate_pct=percentage("anomalous_sessions", "labelled_sessions"),
                overall_rate_pct=percentage(
                    "sum(anomalous_sessions) OVER ()", "sum(labelled_sessions) OVER ()"
                ),
            )
        )
        .filter("department IS NOT NULL")
        .withColumns(
            columns(
                rate_rank="row_number() OVER (ORDER BY anomaly_rate_pct DESC, department)"
            )
        )
    )


def compute_correlations(df: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Compute Pearson correlations for all ordered pairs of measures in one aggregation, excluding nulls pairwise."""

    def correlation_sql(left: str, right: str) -> str:
        if left == right:
            return f"struct(count({left}) AS rows, IF(min({left}) < max({left}), 1D, NULL) AS raw)"
        a, b = (
            f"IF({other_column} IS NULL, NULL, double({column}))"
            for column, other_column in ((left, right), (right, left))
        )
        coefficient = (
            f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
        )
        both_vary = f"min({a}) < max({a}) AND min({b}) < max({b})"
        return (
            f"struct(count({a}) AS rows, IF({both_vary}, {coefficient}, NULL) AS raw)"
        )

    def matrix_cell_sql(left: str, right: str) -> str:
        pair = "_".join(sorted((left, right)))
        return f"'{left}', '{right}', {pair}.rows, {pair}.raw"

    pair_aggs = {
        "_".join(sorted(pair)): correlation_sql(*pair)
        for pair in combinations_with_replacement(measures, 2)
    }
    cells = [matrix_cell_sql(left, right) for left in measures for right in measures]
    return (
        df.agg(*aliased_exprs(**pair_aggs))
        .selectExpr(
            f"stack({len(cells)}, {', '.join(cells)}) AS (measure_a, measure_b, pair_count, correlation)"
        )
        .withColumn("correlation", clip("correlation", -1, 1))
    )


def session_correlations(activity: DataFrame) -> DataFrame:
    """Compute pairwise correlations of volume, USB usage, label, login hour and session duration."""
    return compute_correlations(select_session_measures(activity), SESSION_MEASURES)


def feature_means_by_label(features: DataFrame) -> DataFrame:
    """Compute the mean of each feature in `COMPARED_FEATURES` for normal and anomalous days."""
    return (
        unpivot_measures(features, COMPARED_FEATURES, "is_anomaly")
        .groupBy(*aliased_exprs(feature="measure"))
        .agg(
            *aliased_exprs(
                normal_days="count(value) FILTER (WHERE is_anomaly = 0)",
                anomalous_days="count(value) FILTER (WHERE is_anomaly = 1)",
                normal_mean="bround(avg(value) FILTER (WHERE is_anomaly = 0), 3)",
                anomalous_mean="bround(avg(value) FILTER (WHERE is_anomaly = 1), 3)",
            )
        )
        .join(
            features.sparkSession.sql(
                f"SELECT explode(array({to_sql_literals(COMPARED_FEATURES)})) AS feature"
            ),
            "feature",
            "right",
        )
        .fillna(0, ["normal_days", "anomalous_days"])
    )


def summarize_file_access(activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each file's owner and access statistics, including uncatalogued and never-accessed files."""
    measures = {
        "accesses": "count(*)",
        "outside_accesses": "sum(outside_access)",
        "users": "count(DISTINCT user_id)",
        "total_mb": "sum(volume_mb)",
    }
    access_stats = (
        flag_sessions(activity, catalog)
        .filter("file_accessed = 1")
        .groupBy("files_accessed")
        .agg(*aliased_exprs(**measures))
    )
    files = ruling_entries(catalog).join(access_stats, "files_accessed", "full")
    return files.withColumnRenamed("files_accessed", "file_name").fillna(
        0, list(measures)
    )
