"""Data quality and referential integrity checks for the five onboarding sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from funnelhouse.functions.numbers import rounded_percent
from funnelhouse.onboarding.segments import TIMING_COLUMNS, session_timing
from funnelhouse.onboarding.steps import (
    SESSION_KEYS,
    USER_KEY,
    count_events,
    step_number,
)
from funnelhouse.operators.joins import join_rollups
from funnelhouse.operators.keys import key_presence
from funnelhouse.operators.profiling import profile_columns, value_counts
from funnelhouse.operators.relational import derive, scalar, summarise


def column_profile(
    events: DataFrame, sessions: DataFrame, segments: DataFrame
) -> DataFrame:
    """Profile each column of the enriched event table, ranked by descending null count.

    The enriched table is never materialized. Its columns are profiled per distinct attempt type,
    session and user, weighted by event count, which gives the same counts from far less data.
    """
    attempt_columns = [
        "kyc_step",
        "status",
        "duration_seconds",
        "retry_count",
        "error_code",
    ]
    per_session = count_events(events, SESSION_KEYS)
    per_user = summarise(per_session, USER_KEY, events="sum(events)")
    sessions_with_timing = session_timing(
        join_rollups(per_session, [sessions], SESSION_KEYS)
    )
    rollups = {
        # Event IDs are non-null and unique, so a constant placeholder is enough.
        "attempts": derive(
            count_events(events, attempt_columns), step_no=step_number(), event_id="0L"
        ),
        "sessions": sessions_with_timing.selectExpr(
            "session_id", *TIMING_COLUMNS, "events"
        ),
        "users": join_rollups(per_user, [segments], USER_KEY),
    }
    return profile_columns(rollups, weight="events").selectExpr(
        "column_name",
        "data_type",
        "null_count AS missing_count",
        f"{rounded_percent('null_count', 'row_count', places=2)} AS missing_pct",
        "IF(column_name = 'event_id', row_count, distinct_count) AS distinct_count",
        # An unpartitioned window is safe here: there is only one row per column.
        "row_number() OVER (ORDER BY null_count DESC, column_name) AS missing_rank",
    )


def key_integrity(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row of user ID and session ID overlap counts across the sources."""
    source_names = ("users", "devices", "network", "sessions", "events")
    tables = {name: sources[f"kyc_{name}"] for name in source_names}
    user_counts = summarise(
        key_presence(tables, "user_id"),
        [],
        **{f"users_in_{name}": f"count_if(in_{name})" for name in source_names},
        core_users="count_if(in_users AND in_devices AND in_sessions AND in_events)",
        users_without_events="count_if(in_users AND NOT in_events)",
        unknown_event_users="count_if(in_events AND NOT in_users)",
    )
    session_counts = summarise(
        key_presence(
            {name: tables[name] for name in ("sessions", "events")}, "session_id"
        ),
        [],
        sessions_in_sessions="count_if(in_sessions)",
        sessions_in_events="count_if(in_events)",
        sessions_without_events="count_if(NOT in_events)",
        unknown_event_sessions="count_if(NOT in_sessions)",
        session_sets_match="count_if(in_sessions <> in_events) = 0",
    )
    combined = user_counts.withColumn("sessions", scalar(session_counts, "struct(*)"))
    return combined.selectExpr(*user_counts.columns, "sessions.*")


def category_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute value counts and shares for categorical user, device, network and event columns."""
    event_columns = ("kyc_step", "status", "error_code", "retry_count")
    return value_counts(
        [
            sources["kyc_users"].select("country", "acquisition_source"),
            sources["kyc_devices"].select("device_type", "os"),
            sources["kyc_network"].select("network_type"),
            count_events(sources["kyc_events"], event_columns),
        ],
        weight="events",
    )
