"""Session durations and success rates by time of day.

Events are pre-aggregated per session before the join to sessions, so no join has a hot key.
Duplicate rows do not affect the results.
"""

from pyspark.sql import DataFrame

from funnelhouse.functions.logic import case_when, value_if
from funnelhouse.functions.numbers import rounded_percent
from funnelhouse.onboarding.segments import session_timing
from funnelhouse.onboarding.steps import (
    HAS_USER,
    IS_APPROVAL,
    SESSION_KEYS,
    SUCCEEDED,
    USER_KEY,
    count_events,
    deduplicate_events,
)
from funnelhouse.operators.dedupe import last_per_key
from funnelhouse.operators.distributions import describe
from funnelhouse.operators.joins import join_rollups
from funnelhouse.operators.relational import summarise


def session_durations(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Estimate the end time and duration of each session.

    Events have no timestamps, so all are assumed to begin at the session start, and the longest
    determines the end. `total_event_minutes` is the duration if they run sequentially instead.
    """
    per_session = summarise(
        deduplicate_events(events, *SESSION_KEYS, "duration_seconds"),
        SESSION_KEYS,
        n="count(*)",
        longest="max(duration_seconds)",
        total="sum(duration_seconds)",
    )
    return join_rollups(sessions, [per_session], SESSION_KEYS).selectExpr(
        *SESSION_KEYS,
        "session_start",
        "session_start + longest * INTERVAL 1 SECOND AS session_end",
        "coalesce(n, 0) AS event_count",
        f"{value_if('session_start IS NOT NULL', 'longest / 60')} AS session_duration_minutes",
        "total / 60 AS total_event_minutes",
    )


def duration_by_outcome(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the mean and median last-session duration for completed and dropped users."""
    per_session = summarise(
        events.filter(HAS_USER),
        SESSION_KEYS,
        last_id="max(event_id)",
        minutes="max(duration_seconds) / 60",
        outcome=case_when(
            {"completed": f"max_by({IS_APPROVAL}, event_id)"}, otherwise="dropped"
        ),
    )
    timed_sessions = sessions.filter("session_start IS NOT NULL")
    last_sessions = last_per_key(per_session, USER_KEY, ["last_id"]).join(
        timed_sessions, SESSION_KEYS, "left_semi"
    )
    return describe(
        last_sessions, ["outcome"], "minutes", {"median_minutes": 0.5}
    ).selectExpr(
        "outcome",
        "value_count AS user_count",
        "mean_value AS mean_minutes",
        "median_minutes",
    )


def success_by_time(
    sessions: DataFrame, events: DataFrame, by: str = "derived_time_of_day"
) -> DataFrame:
    """Compute the event success rate by the daypart or `day_of_week` of the session start."""
    per_session = count_events(events, SESSION_KEYS, succeeded=SUCCEEDED)
    timed_sessions = session_timing(sessions.filter("session_start IS NOT NULL"))
    return summarise(
        per_session.join(timed_sessions, SESSION_KEYS),
        [by],
        event_count="sum(events)",
        success_events="sum(succeeded)",
        success_pct=rounded_percent("sum(succeeded)", "sum(events)"),
    )
