"""Find user-days whose risk level depends on how or when their features were computed."""

from pyspark.sql import DataFrame

from daywatch.functions.sql import columns
from daywatch.models.scoring import RiskModel
from daywatch.operators.features import WindowFrames, with_features
from daywatch.operators.lookups import restrict_to_users
from daywatch.operators.profiles import (
    LIVE_RECORD_COUNT_SQL,
    USER_DAY_KEYS,
    live_visits,
    aggregate_historical_visits,
    profiles_of,
)
from daywatch.operators.sessions import filter_valid_records, flag_sessions
from daywatch.workspace import materialize


def find_batch_live_level_mismatches(
    profiles_df: DataFrame, model: RiskModel
) -> DataFrame:
    """Return user-days whose risk level differs between batch (active-day) and live (calendar-day) window frames.

    Both sets of windows run over the same sorted profiles, so the comparison needs no join.
    """
    batch_scores_df = model.score(
        with_features(profiles_df, WindowFrames.ACTIVE_DAYS)
    ).withColumns(
        columns(
            batch="struct(risk_score, risk_level, login_hour_deviation, usb_freq_7day, distinct_locations_7day)"
        )
    )
    return (
        model.score(with_features(batch_scores_df, WindowFrames.CALENDAR_DAYS))
        .filter("batch.risk_level <> risk_level")
        .selectExpr(
            *USER_DAY_KEYS,
            "batch.risk_score AS batch_score",
            "batch.risk_level AS batch_level",
            "risk_score AS live_score",
            "risk_level AS live_level",
            "batch.login_hour_deviation - login_hour_deviation AS hour_deviation_gap",
            "batch.usb_freq_7day - usb_freq_7day AS usb_gap",
            "batch.distinct_locations_7day - distinct_locations_7day AS locations_gap",
        )
    )


def find_level_changes_after_append(
    activity_df: DataFrame, live_df: DataFrame, catalog_df: DataFrame, model: RiskModel
) -> DataFrame:
    """Return one row per historical user-day whose risk level changes after appending the valid live records.

    Only users with valid live records are rescored.
    """
    live_df = filter_valid_records(live_df)
    historical_df = materialize(
        restrict_to_users(
            aggregate_historical_visits(flag_sessions(activity_df, catalog_df)), live_df
        )
    )
    combined_df = historical_df.unionByName(
        live_visits(flag_sessions(live_df.distinct(), catalog_df))
    )
    old_scores_df = model.score(with_features(profiles_of(historical_df)))
    new_scores_df = model.score(
        with_features(profiles_of(combined_df, added_records=LIVE_RECORD_COUNT_SQL))
    )
    return (
        old_scores_df.selectExpr(
            *USER_DAY_KEYS, "risk_score AS old_score", "risk_level AS old_level"
        )
        .join(
            new_scores_df.selectExpr(
                *USER_DAY_KEYS,
                "risk_score AS new_score",
                "risk_level AS new_level",
                "added_records",
            ),
            list(USER_DAY_KEYS),
        )
        .filter("old_level <> new_level")
    )
