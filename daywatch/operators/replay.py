"""Point-in-time features: the state of each session's user-day when that session arrived.

Recomputing a user's history for every session would be quadratic. Instead, each session is converted
into *deltas* (to its daily totals, the volume baseline and the rolling windows of later days),
and the features are computed as running sums of those deltas. Sessions may arrive out of
date order.

All window functions share one shuffle by user and slice. To handle skew, a hot key is split into
slices by arrival order, and each slice is seeded with the daily totals of all preceding rows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from daywatch.functions.sql import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    columns,
    aliased_exprs,
    over,
)
from daywatch.operators.features import BASELINE_DAYS, WEEK_DAYS, with_baseline_features
from daywatch.operators.ordering import SlicePlan, plan_slices, repartition_by_keys
from daywatch.operators.profiles import (
    DAILY_SUM_EXPRS,
    MERGE_TOTALS_EXPRS,
    USER_DAY_KEYS,
)
from daywatch.operators.sessions import filter_attributable_sessions
from daywatch.schemas import FEATURE_NAMES

_SLICE_KEYS = ("user_id", "slice")
_LOCATION_KEYS = (*USER_DAY_KEYS, "login_location")


def compute_features_as_of_arrival(
    sessions: DataFrame,
    order_cols: Sequence[str],
    history: DataFrame | None = None,
    passthrough_cols: Sequence[str] = (),
    session_row_count: int | None = None,
    history_row_count: int | None = None,
) -> DataFrame:
    """Compute rolling calendar-window features for each flagged session, using sessions up to and including it.

    `order_cols` defines the arrival order and must uniquely identify a session. `history` holds visits
    that precede all the sessions. The result contains `order_cols`, `passthrough_cols`, user, date and
    the six features. Both inputs are counted to size partitions unless their row counts are provided.
    """
    arrivals = filter_attributable_sessions(sessions).select(
        *order_cols,
        *passthrough_cols,
        *_LOCATION_KEYS,
        *aliased_exprs(
            **DAILY_SUM_EXPRS, earliest_login_hour="login_hour", is_arrival="true"
        ),
    )
    slice_plan = plan_slices(arrivals, ["user_id"], order_cols, session_row_count)
    arrivals = slice_plan.assign(arrivals)

    input_dfs = [arrivals]
    estimated_rows = slice_plan.rows
    if slice_plan.cut_count:
        input_dfs.append(_build_carryover_rows(arrivals, slice_plan))
    if history is not None:
        input_dfs.append(_build_history_seed_rows(history, slice_plan))
        # Unlike most sessions, a visit is likely to explode into one row per day of the week starting on its date.
        estimated_rows += WEEK_DAYS * (
            history.count() if history_row_count is None else history_row_count
        )
    entries = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), input_dfs
    )

    # Sort seed rows first, by ascending date, followed by arrivals. Ties between seed rows of the same day
    # are harmless because arrivals depend only on their sum.
    turn_order = ["opening_date NULLS LAST", *order_cols]
    replayed = (
        repartition_by_keys(entries, slice_plan.partitioning, estimated_rows)
        .withColumns(columns(opening_date="IF(is_arrival, NULL, date)"))
        .transform(_with_running_day_totals, turn_order)
        .transform(_with_sequence_columns, turn_order)
        .transform(_with_running_baseline, turn_order)
        .transform(_with_running_window_features)
    )
    return with_baseline_features(replayed.filter("is_arrival")).selectExpr(
        *order_cols, *USER_DAY_KEYS, *passthrough_cols, *FEATURE_NAMES
    )


def _build_history_seed_rows(history: DataFrame, slice_plan: SlicePlan) -> DataFrame:
    """Aggregate each user's stored history into seed rows and replicate them to all of that user's slices."""
    totals = slice_plan.with_last_slice(
        history.groupBy(*_LOCATION_KEYS).agg(*aliased_exprs(**MERGE_TOTALS_EXPRS))
    )
    slice_expr = "explode(sequence(0, last_slice))" if slice_plan.cut_count else "0"
    return totals.selectExpr(
        *_LOCATION_KEYS, *MERGE_TOTALS_EXPRS, f"{slice_expr} AS slice"
    )


def _build_carryover_rows(arrivals: DataFrame, slice_plan: SlicePlan) -> DataFrame:
    """Build seed rows for a hot key's later slices: one row per day and location seen in earlier slices."""
    location_window = over(_LOCATION_KEYS, ["slice"])
    return (
        arrivals.filter(slice_plan.may_be_cut)
        .groupBy(*_LOCATION_KEYS, "slice")
        .agg(*aliased_exprs(**MERGE_TOTALS_EXPRS))
        .transform(slice_plan.with_last_slice)
        .withColumns(
            columns(
                **{
                    name: f"{agg_expr} {location_window}"
                    for name, agg_expr in MERGE_TOTALS_EXPRS.items()
                },
                valid_until=f"coalesce(lead(slice) {location_window}, last_slice)",
            )
        )
        .filter("slice < valid_until")
        .selectExpr(
            *_LOCATION_KEYS,
            *MERGE_TOTALS_EXPRS,
            "explode(sequence(slice + 1, valid_until)) AS slice",
        )
    )


def _with_running_day_totals(
    entries: DataFrame, turn_order: Sequence[str]
) -> DataFrame:
    """Replace volume, file counts and hour with running daily aggregates, and add the previous volume and hour."""
    day_keys = [*_SLICE_KEYS, "date"]
    cumulative_window = over(day_keys, turn_order, CUMULATIVE_FRAME)
    preceding_window = over(day_keys, turn_order, PRECEDING_FRAME)
    return entries.withColumns(
        columns(
            total_mb=f"sum(total_mb) {cumulative_window}",
            file_accesses=f"sum(file_accesses) {cumulative_window}",
            outside_accesses=f"sum(outside_accesses) {cumulative_window}",
            earliest_login_hour=f"min(earliest_login_hour) {cumulative_window}",
            previous_mb=f"sum(total_mb) {preceding_window}",
            previous_hour=f"min(earliest_login_hour) {preceding_window}",
        )
    )


def _with_sequence_columns(entries: DataFrame, turn_order: Sequence[str]) -> DataFrame:
    """Add a row number within each slice, plus columns that relate each row to the preceding ones.

    `sighted_days` counts the days, starting at the row's date, whose weekly window is already known
    to include its location because the previous row had the same location.
    """
    slice_window = over(_SLICE_KEYS, turn_order)
    cumulative_window = over(_SLICE_KEYS, turn_order, CUMULATIVE_FRAME)
    gap_days = f"datediff(date, lag(date) {slice_window})"
    return entries.withColumns(
        columns(
            turn=f"row_number() {cumulative_window}",
            back_dated=f"date < max(date) {cumulative_window}",
            origin=f"rint(first(total_mb) {cumulative_window})",
            first_scored_date=f"min(IF(is_arrival, date, NULL)) {over(_SLICE_KEYS, turn_order, UNBOUNDED_FRAME)}",
            sighted_days=f"IF(login_location = lag(login_location) {slice_window} AND {gap_days} >= 0, {WEEK_DAYS} - {gap_days}, 0)",
        )
    )


def _with_running_baseline(entries: DataFrame, turn_order: Sequence[str]) -> DataFrame:
    """Add the running mean and standard deviation of the user's daily totals.

    A running sum of squares suffers catastrophic cancellation when totals are large and close together.
    To preserve precision, totals are shifted by the rounded first total, `origin`, and split into whole
    megabytes, whose sums cancel exactly, and small remainders.
    """
    cumulative_window = over(_SLICE_KEYS, turn_order, CUMULATIVE_FRAME)

    def build_moment_exprs(total_col: str) -> dict[str, str]:
        whole_mb = f"(rint({total_col}) - origin)"
        remainder = f"({total_col} - rint({total_col}))"
        return {
            "whole_sum": whole_mb,
            "rest_sum": remainder,
            "whole_squares": f"{whole_mb} * {whole_mb}",
            "rest_squares": f"{remainder} * (2 * {whole_mb} + {remainder})",
        }

    current_moments = build_moment_exprs("total_mb")
    previous_moments = build_moment_exprs("previous_mb")
    variance_numerator = "(days * whole_squares - whole_sum * whole_sum) + (days * rest_squares - rest_sum * (2 * whole_sum + rest_sum))"
    running_sums = {
        name: f"sum({current_moments[name]} - coalesce({previous_moments[name]}, 0D)) {cumulative_window}"
        for name in current_moments
    }
    return entries.withColumns(
        columns(
            days=f"sum(int(previous_mb IS NULL)) {cumulative_window}", **running_sums
        )
    ).withColumns(
        columns(
            mean_mb="origin + try_divide(whole_sum + rest_sum, days)",
            std_mb=f"sqrt(try_divide(greatest({variance_numerator}, 0D), days * (days - 1)))",
        )
    )


def _with_running_window_features(entries: DataFrame) -> DataFrame:
    """Add `usual_hour`, `usb_freq_7day` and `distinct_locations_7day` as of each row.

    A row that affects the rolling windows of later days is exploded to each of those days, offset by
    `ahead`, and included in their running sums. The common case needs no extra rows: an earliest hour
    that is not back-dated arrived before all rows of later days, so a sum over dates accounts for it.
    """
    may_add_location = f"login_location IS NOT NULL AND sighted_days < {WEEK_DAYS}"
    exploded = (
        entries.filter(f"datediff(first_scored_date, date) < {BASELINE_DAYS}")
        .withColumns(
            columns(
                hours="coalesce(earliest_login_hour, 0) - coalesce(previous_hour, 0)",
                hour_days="int(earliest_login_hour IS NOT NULL AND previous_hour IS NULL)",
                revises_hour="back_dated AND earliest_login_hour IS DISTINCT FROM previous_hour",
            )
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, CASE WHEN revises_hour THEN {BASELINE_DAYS - 1}"
            f" WHEN usb_count > 0 OR {may_add_location} THEN {WEEK_DAYS - 1} ELSE 0 END)) AS ahead",
        )
        .withColumns(
            columns(
                day="unix_date(date) + ahead",
                usb_count=f"IF(ahead < {WEEK_DAYS}, usb_count, 0)",
                login_location=f"IF(ahead >= sighted_days AND ahead < {WEEK_DAYS}, login_location, NULL)",
            )
        )
        .filter(
            "ahead = 0 OR revises_hour OR usb_count > 0 OR login_location IS NOT NULL"
        )
    )
    location_row_number = (
        f"row_number() {over([*_SLICE_KEYS, 'day', 'login_location'], ['turn'])}"
    )
    deltas = exploded.withColumns(
        columns(
            new_location=f"int(login_location IS NOT NULL AND {location_row_number} = 1)"
        )
    )

    cumulative_window = over([*_SLICE_KEYS, "day"], ["turn"], CUMULATIVE_FRAME)

    def sum_over_prior_days(delta_col: str) -> str:
        prior_sum, expired_sum = (
            f"coalesce(sum(IF(revises_hour, 0, {delta_col})) "
            f"{over(_SLICE_KEYS, ['day'], f'RANGE BETWEEN UNBOUNDED PRECEDING AND {offset_days} PRECEDING')}, 0)"
            for offset_days in (1, BASELINE_DAYS)
        )
        return f"{prior_sum} - {expired_sum}"

    return (
        deltas.withColumns(
            columns(
                usb_freq_7day=f"sum(usb_count) {cumulative_window}",
                distinct_locations_7day=f"int(sum(new_location) {cumulative_window})",
                direct_hours=f"sum(IF(ahead = 0 OR revises_hour, hours, 0)) {cumulative_window}",
                direct_hour_days=f"sum(IF(ahead = 0 OR revises_hour, hour_days, 0)) {cumulative_window}",
            )
        )
        .filter("ahead = 0")
        .withColumns(
            columns(
                usual_hour=f"try_divide(direct_hours + {sum_over_prior_days('hours')},"
                f" direct_hour_days + {sum_over_prior_days('hour_days')})"
            )
        )
    )
