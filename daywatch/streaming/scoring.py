"""Streaming jobs that evaluate each record against its user's history.

The raw log is read once, on first startup, and aggregated into the `visits` table. After that, each
batch reads only the buckets containing its users and merges in its visits for subsequent batches.
"""

from abc import abstractmethod
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from daywatch import schemas
from daywatch.functions.sql import columns, aliased_exprs
from daywatch.models.scoring import RiskModel
from daywatch.models.store import load_model
from daywatch.operators.alerts import build_alerts
from daywatch.operators.features import (
    compute_changed_features,
    compute_current_baselines,
    with_features,
)
from daywatch.operators.lookups import join_computed_lookup, build_user_filter
from daywatch.operators.ordering import scoped_partition_sizing
from daywatch.operators.profiles import (
    DAILY_SUM_EXPRS,
    LIVE_RECORD_COUNT_SQL,
    USER_DAY_KEYS,
    live_visits,
    aggregate_historical_visits,
    profiles_of,
)
from daywatch.operators.replay import compute_features_as_of_arrival
from daywatch.operators.sessions import ARRIVAL_ORDER, flag_sessions
from daywatch.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    schema,
)
from daywatch.session import run_concurrently
from daywatch.sources.features_table import LIVE_FEATURES, read_features
from daywatch.sources.incremental import BEFORE_FIRST_BATCH, AppendTable, MergeTable
from daywatch.sources.tables import read_activity, read_alerts, read_catalog
from daywatch.streaming.base import RecordJob, WriteAction
from daywatch.streaming.intake import ActivityAppendJob, RequestValidationJob

VISITS = schema(
    **schemas.IDENTITY,
    date=DATE,
    login_location=STRING,
    first_seen=schema(received_at=TIMESTAMP, id=BIGINT),
    **{**dict.fromkeys(DAILY_SUM_EXPRS, BIGINT), "total_mb": DOUBLE},
    earliest_login_hour=INT,
    is_anomaly=INT,
    added_in=BIGINT,
    last_received=TIMESTAMP,
)
# Columns that an alert takes from the record that triggered it.
_ALERT_DETAIL_COLUMNS = (
    "name",
    "department",
    "role",
    "application_used",
    "files_accessed",
)
SCORES = schema(
    record_id=BIGINT,
    added_in=BIGINT,
    received_at=TIMESTAMP,
    user_id=STRING,
    date=DATE,
    **dict.fromkeys(_ALERT_DETAIL_COLUMNS, STRING),
    **schemas.FEATURE_FIELDS,
    risk_score=DOUBLE,
    risk_level=STRING,
    alert_triggered=BOOLEAN,
)
BASELINES = schema(
    user_id=STRING,
    live_records=BIGINT,
    active_days=BIGINT,
    last_date=DATE,
    mean_daily_mb=DOUBLE,
    std_daily_mb=DOUBLE,
    mean_login_hour_30day=DOUBLE,
    usb_freq_7day=BIGINT,
    distinct_locations_7day=INT,
)


class BatchRowCounts(NamedTuple):
    """Row counts for a batch: its records and the prior visits of its users."""

    records: int
    visits: int


def _aggregate_batch_visits(sessions: DataFrame, batch: int) -> DataFrame:
    return live_visits(sessions, added_in=f"{batch}L", last_received="max(received_at)")


def _count_batch_rows(prior_visits: DataFrame, sessions: DataFrame) -> BatchRowCounts:
    tagged_rows = prior_visits.selectExpr("false AS is_new").union(
        sessions.selectExpr("true AS is_new")
    )
    return BatchRowCounts(
        *tagged_rows.selectExpr("count_if(is_new)", "count_if(NOT is_new)").first()
    )


def _build_updated_profiles(
    prior_visits: DataFrame,
    new_visits: DataFrame,
    rows: BatchRowCounts,
    **extra_aggs: str,
) -> DataFrame:
    """Build daily profiles for a batch's users from their prior and new visits."""
    return profiles_of(prior_visits.unionByName(new_visits), sum(rows), **extra_aggs)


def _find_out_of_order_users(prior_visits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return users with out-of-order records, their earliest new `received_at` (`since`) and first batch to replay."""
    earliest_arrivals = sessions.groupBy("user_id").agg(
        *aliased_exprs(since="min(received_at)")
    )
    scored_batches = prior_visits.filter("last_received IS NOT NULL").groupBy(
        "user_id", "added_in"
    )
    affected_batches = (
        scored_batches.agg(*aliased_exprs(until="max(last_received)"))
        .join(earliest_arrivals, "user_id")
        .filter("until >= since")
    )
    return affected_batches.groupBy("user_id", "since").agg(
        *aliased_exprs(replay_from="min(added_in)")
    )


@dataclass(kw_only=True)
class HistoryJob(RecordJob):
    """Base class for jobs that bootstrap from the `history` log and look up file owners in `catalog`."""

    history: str
    catalog: str | None

    @property
    def visits(self) -> MergeTable:
        return self._merge_table("visits", VISITS)

    @abstractmethod
    def update(
        self,
        sessions: DataFrame,
        prior_visits: DataFrame,
        batch: int,
        rows: BatchRowCounts,
    ) -> None:
        """Write the results for a batch of flagged records, given their users' prior visits.

        Called after the current batch's visits have been stored.
        """

    def prepare(self, history_rows: int | None = None) -> None:
        """Aggregate the history into visits, counting its rows to size partitions unless `history_rows` is given."""

        def build_initial_visits() -> DataFrame:
            visits = aggregate_historical_visits(self._flagged(activity))
            return visits.withColumns(
                columns(
                    added_in=f"{BEFORE_FIRST_BATCH}L", last_received="timestamp(NULL)"
                )
            )

        if not self.visits.is_started():
            activity = read_activity(self.spark, self.history)
            with scoped_partition_sizing(
                self.spark, activity.count() if history_rows is None else history_rows
            ):
                self.visits.start_with(build_initial_visits, like=self.history)

    def writes(self, records: DataFrame, batch: int) -> list[WriteAction]:
        sessions, user_filter = run_concurrently(
            self.spark,
            lambda: self._flagged(records),
            lambda: build_user_filter(records),
        )
        prior_visits = self.visits.read(batch - 1, user_filter)

        def write_batch() -> None:
            row_counts = _count_batch_rows(prior_visits, records)
            with scoped_partition_sizing(self.spark, sum(row_counts)):
                self.visits.merge(_aggregate_batch_visits(sessions, batch), batch)
                self.update(sessions, prior_visits, batch, row_counts)

        return [write_batch]

    def _flagged(self, activity: DataFrame) -> DataFrame:
        return flag_sessions(
            activity, read_catalog(self.spark, self.catalog) if self.catalog else None
        )


@dataclass(kw_only=True)
class BaselineUpdateJob(HistoryJob):
    """Maintain one current row in `baselines` for each user with a live record. No file catalog is needed."""

    catalog: str | None = None

    @property
    def baselines(self) -> MergeTable:
        return self._merge_table("baselines", BASELINES, "user_id")

    def update(
        self,
        sessions: DataFrame,
        prior_visits: DataFrame,
        batch: int,
        rows: BatchRowCounts,
    ) -> None:
        daily_profiles = _build_updated_profiles(
            prior_visits,
            self.visits.changes(batch),
            rows,
            live_records=LIVE_RECORD_COUNT_SQL,
        )
        self.baselines.merge(
            compute_current_baselines(daily_profiles, live_records="sum(live_records)"),
            batch,
        )

    def result(self) -> DataFrame:
        return self.baselines.read()


@dataclass(kw_only=True)
class FeatureUpdateJob(HistoryJob):
    """Incrementally update `features` to match a full recompute over the historical and live records.

    A batch rewrites only the days whose window frames it affects; `read_features` derives the z-scores.
    """

    @property
    def features(self) -> MergeTable:
        return self._merge_table("features", LIVE_FEATURES, *USER_DAY_KEYS)

    def prepare(self, history_rows: int | None = None) -> None:
        HistoryJob.prepare(self, history_rows)
        if not self.features.is_started():
            visits = self.visits.read()
            visit_count = visits.count()
            with scoped_partition_sizing(self.spark, visit_count):
                self.features.start_with(
                    lambda: with_features(profiles_of(visits, visit_count)),
                    like=self.visits.path,
                )

    def update(
        self,
        sessions: DataFrame,
        prior_visits: DataFrame,
        batch: int,
        rows: BatchRowCounts,
    ) -> None:
        daily_profiles = _build_updated_profiles(
            prior_visits,
            self.visits.changes(batch),
            rows,
            is_changed=f"max(added_in) = {batch}",
        )
        self.features.merge(compute_changed_features(daily_profiles), batch)

    def result(self) -> DataFrame:
        return read_features(self.spark, self.features.path)


@dataclass(kw_only=True)
class LiveAlertsJob(HistoryJob):
    """Score each record as of its arrival time into `scores`, and append to `alerts` if its risk level is High.

    Files may land in any order. An out-of-order record causes its user's later records to be rescored
    and their alerts corrected. The alerts table is seeded from `earlier_alerts`, if it exists.
    """

    model: str
    model_type: str | None = None
    earlier_alerts: str | None = None

    @property
    def scores(self) -> MergeTable:
        return self._merge_table("scores", SCORES, "record_id", "added_in")

    @property
    def alerts(self) -> AppendTable:
        return self._append_table("alerts", schemas.ALERTS)

    @cached_property
    def risk_model(self) -> RiskModel:
        return load_model(self.spark, self.model, self.model_type)

    def prepare(self, history_rows: int | None = None) -> None:
        steps = [lambda: self.risk_model, partial(super().prepare, history_rows)]
        if self.earlier_alerts:
            steps.append(
                partial(
                    self.alerts.start_with,
                    lambda: read_alerts(self.spark, self.earlier_alerts),
                )
            )
        run_concurrently(self.spark, *steps)

    def update(
        self,
        sessions: DataFrame,
        prior_visits: DataFrame,
        batch: int,
        rows: BatchRowCounts,
    ) -> None:
        arrival_count, prior_visit_count = rows
        arrivals = sessions.withColumns(columns(added_in=f"{batch}L", is_due="true"))
        out_of_order_users = _find_out_of_order_users(prior_visits, sessions)
        replay_from = (
            out_of_order_users.selectExpr("min(replay_from)").first()[0]
            if batch
            else None
        )
        if replay_from is not None:
            # Aggregated visits cannot be split into records, so replay these users from their first affected batch.
            stored_records = self.accepted.read_batches(
                range(replay_from, batch)
            ).withColumnRenamed("batch", "added_in")
            replay_records = join_computed_lookup(
                stored_records, out_of_order_users, "user_id", "inner"
            ).filter("added_in >= replay_from")
            replay_records = self._flagged(replay_records).withColumns(
                columns(is_due="received_at >= since")
            )
            arrivals = arrivals.union(replay_records.select(*arrivals.columns))
            prior_visits = join_computed_lookup(
                prior_visits, out_of_order_users, "user_id"
            ).filter("(added_in >= replay_from) IS NOT TRUE")
            arrival_count, prior_visit_count = _count_batch_rows(prior_visits, arrivals)

        passthrough_columns = [*_ALERT_DETAIL_COLUMNS, "added_in", "is_due"]
        features = compute_features_as_of_arrival(
            arrivals,
            ARRIVAL_ORDER,
            prior_visits,
            passthrough_columns,
            arrival_count,
            prior_visit_count,
        )
        scored = self.risk_model.score(features.filter("is_due"))
        self.scores.merge(
            scored.withColumns(columns(alert_triggered="risk_level = 'High'")), batch
        )
        self._write_alerts(self.scores.changes(batch), batch)
        if replay_from is not None:
            rescored_batches = (
                self.scores.changes(batch)
                .filter(f"added_in < {batch}")
                .select("added_in")
                .distinct()
            )
            current_scores = self.scores.read()
            for (rescored_batch,) in rescored_batches.collect():
                self._write_alerts(current_scores, rescored_batch)

    def _write_alerts(self, scores: DataFrame, batch: int) -> None:
        self.alerts.append(
            build_alerts(scores.filter(f"added_in = {batch}"), "received_at"), batch
        )

    def result(self) -> DataFrame:
        """Return the alerts raised by this job, each with its record ID."""
        return build_alerts(self.scores.read(), "received_at", "record_id")


@dataclass(kw_only=True)
class LiveScoringJob(LiveAlertsJob, FeatureUpdateJob, ActivityAppendJob):
    """End-to-end streaming job: score records, raise alerts, append to `activity` and update `features`.

    `activity` is seeded with a copy of the history. Any batch job can read `activity` as its log
    and `features` as its features table.
    """

    def prepare(self, history_rows: int | None = None) -> None:
        copied_rows = self._copy_history()
        super().prepare(copied_rows or history_rows)

    def writes(self, records: DataFrame, batch: int) -> list[WriteAction]:
        return [
            *super().writes(records, batch),
            *ActivityAppendJob.writes(self, records, batch),
        ]

    def update(
        self,
        sessions: DataFrame,
        prior_visits: DataFrame,
        batch: int,
        rows: BatchRowCounts,
    ) -> None:
        run_concurrently(
            self.spark,
            lambda: LiveAlertsJob.update(self, sessions, prior_visits, batch, rows),
            lambda: FeatureUpdateJob.update(self, sessions, prior_visits, batch, rows),
        )

    def result(self) -> DataFrame:
        return self.scores.read()


@dataclass(kw_only=True)
class RequestScoringJob(RequestValidationJob, LiveScoringJob):
    """End-to-end streaming job for JSON requests: validate each batch and immediately score its accepted records."""

    def process(self, rows: DataFrame, batch: int) -> None:
        super().process(rows, batch)
        self._process_accepted(batch)

    def result(self) -> DataFrame:
        return self.scores.read()
