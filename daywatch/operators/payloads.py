"""Each user's full activity history as nested records, ready to be written as JSON."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from daywatch import schemas
from daywatch.functions.numeric import replace_non_finite_with_null
from daywatch.functions.sql import PRECEDING_FRAME, columns, aliased_exprs, over
from daywatch.operators.lookups import user_bucket
from daywatch.operators.ordering import SlicePlan, plan_slices, estimate_num_partitions
from daywatch.operators.reports import EARLIEST_IDENTITY_AGGS
from daywatch.operators.sessions import filter_attributable_sessions, time_order

SESSIONS_PER_CHUNK = 2000
_CHUNKS_PER_SLICE = 10**9


def _sortable_entry_sql(sort_key: str, fields: Sequence[str]) -> str:
    return f"struct({sort_key} AS place, struct({', '.join(fields)}) AS item)"


def _collect_sorted_sql(entry: str) -> str:
    """Build a SQL aggregate that collects the `item` of each non-null entry into an array sorted by `place`."""
    return f"sort_array(collect_list({entry})).item"


def plan_session_slices(scored_days: DataFrame, activity: DataFrame) -> SlicePlan:
    """Plan chronological slices of high-volume users for jobs that sort daily rows and sessions together.

    Boundaries are based only on attributable sessions, while `rows` is the combined row count of both tables.
    """
    row_count, attributable_count = activity.selectExpr(
        "count(*)", "count(user_id, date)"
    ).first()
    slices = plan_slices(
        filter_attributable_sessions(activity),
        ["user_id"],
        time_order(activity),
        attributable_count,
    )
    return replace(slices, rows=row_count + scored_days.count())


def payload_pieces(
    scored_days: DataFrame,
    activity: DataFrame,
    sessions_per_chunk: int = SESSIONS_PER_CHUNK,
    tasks: int | None = None,
    slices: SlicePlan | None = None,
) -> DataFrame:
    """Build each user's `metadata`, `daily_activity` and `raw_sessions`, with JSON-safe numbers, in one shuffle.

    Most users fit in one chunk (`piece` 0). A high-volume user's sessions overflow into session-only chunks,
    which bounds record size without truncating data. Chunk numbers are increasing but not consecutive.

    `tasks` sets the partition count. Each partition holds one user bucket, so chunks can be written by bucket
    without another shuffle. Only a high-volume user's later slices go to subsequent partitions.
    Pass `slices` from `plan_session_slices` to avoid counting and sampling the log again.
    """
    sessions = replace_non_finite_with_null(filter_attributable_sessions(activity))
    order = time_order(activity)
    slices = slices or plan_slices(sessions, ["user_id"], order)
    day_entry = _sortable_entry_sql(
        "date", [*schemas.FEATURES.names, "risk_score", "risk_level"]
    )
    days = replace_non_finite_with_null(scored_days).selectExpr(
        "user_id", "0 AS slice", f"{day_entry} AS day"
    )
    identity_fields = ", ".join(f"day.item.{name}" for name in schemas.IDENTITY)
    tasks = tasks or estimate_num_partitions(activity.sparkSession, slices.rows)
    partition_keys = ["task", *slices.partitioning]
    return (
        slices.assign(sessions)
        .unionByName(days, allowMissingColumns=True)
        .withColumn(
            "task", (user_bucket(col("user_id"), lit(tasks)) + col("slice")) % tasks
        )
        .repartitionById(tasks, "task")
        # Daily rows have a null session date, so they sort first and land in the first chunk.
        .withColumns(
            columns(
                earlier=f"count(date) {over(partition_keys, order, PRECEDING_FRAME)}"
            )
        )
        .groupBy(
            *partition_keys,
            *aliased_exprs(
                piece=f"slice * {_CHUNKS_PER_SLICE}L + earlier DIV {sessions_per_chunk}"
            ),
        )
        .agg(
            *aliased_exprs(
                metadata=f"min_by(struct({identity_fields}), day.place)",
                daily_activity=_collect_sorted_sql("day"),
                raw_sessions=_collect_sorted_sql(
                    f"IF(day IS NULL, {_sortable_entry_sql('earlier', activity.columns)}, NULL)"
                ),
            )
        )
        .drop("task", "slice")
    )


def build_payload_summaries(scored_days: DataFrame, activity: DataFrame) -> DataFrame:
    """Return one row per payload with the user's identity, daily scores, session count, and first and last log IDs."""
    sort_key = f"struct({', '.join(dict.fromkeys([*time_order(activity), 'log_id']))})"
    session_stats = (
        filter_attributable_sessions(activity)
        .groupBy("user_id")
        .agg(
            *aliased_exprs(
                session_count="count(*)",
                first_log_id=f"min({sort_key}).log_id",
                last_log_id=f"max({sort_key}).log_id",
            )
        )
    )
    scores_expr = _collect_sorted_sql(
        _sortable_entry_sql("date", ["date", "risk_score", "risk_level"])
    )
    timelines = scored_days.groupBy("user_id").agg(
        *aliased_exprs(**EARLIEST_IDENTITY_AGGS, daily_activity=scores_expr)
    )
    return timelines.join(session_stats, "user_id")


def explode_payload_entries(chunks: DataFrame) -> DataFrame:
    """Explode payloads into one row per entry, with its `section` and `position`. Missing fields are null."""
    # The window only processes one session count per chunk.
    offset_expr = f"coalesce(sum(size(raw_sessions)) {over(['user_id'], ['piece'], PRECEDING_FRAME)}, 0) AS earlier"
    chunks_with_offsets = chunks.join(
        chunks.selectExpr("user_id", "piece", offset_expr), ["user_id", "piece"], "left"
    )
    fields = dict.fromkeys(
        [*schemas.FEATURES.names, "risk_score", "risk_level", *schemas.ACTIVITY_FIELDS]
    )

    def build_section_sql(name: str, array_expr: str, offset: str = "0L") -> str:
        section_fields = chunks.selectExpr(f"inline({array_expr})").columns
        values = ", ".join(
            (
                f"item.{field} AS {field}"
                if field in section_fields
                else f"NULL AS {field}"
            )
            for field in fields
        )
        entry = (
            f"struct('{name}' AS section, {offset} + place + 1 AS position, {values})"
        )
        return f"transform(coalesce({array_expr}, array()), (item, place) -> {entry})"

    # Concatenate the sections as arrays; a union would read and parse the chunks once per section.
    sections = (
        build_section_sql("metadata", "array_compact(array(metadata))"),
        build_section_sql("daily_activity", "daily_activity"),
        build_section_sql("raw_sessions", "raw_sessions", "earlier"),
    )
    return chunks_with_offsets.selectExpr(f"inline(concat({', '.join(sections)}))")
