"""User-level onboarding analysis: outcomes, effort to approval and step transitions.

All functions take raw events and are unaffected by duplicate rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.aggregates import last_non_null
from funnelhouse.functions.logic import flag, literal, is_in, value_if, fill_null
from funnelhouse.functions.numbers import percent
from funnelhouse.onboarding.steps import (
    FAILED,
    HAS_USER,
    IS_APPROVAL,
    SESSION_KEYS,
    STEPS,
    SUCCEEDED,
    USER_KEY,
    filter_by_steps,
    deduplicate_events,
)
from funnelhouse.operators.dedupe import last_per_key
from funnelhouse.operators.joins import join_rollups, lookup
from funnelhouse.operators.ordering import (
    with_row_number,
    with_group_totals,
    with_next_value,
)
from funnelhouse.operators.relational import derive, summarise
from funnelhouse.operators.reshape import UNKNOWN

# Placeholder for the step and status before a user's first event and after their last.
BOUNDARY_STATE = "None"

_EVENT_STATE_COLUMNS = ("session_id", "kyc_step", "status")


def last_outcome(
    events: DataFrame,
    order: Sequence[str] = ("event_id",),
    require_success: bool = False,
) -> DataFrame:
    """Return each user's last event by the `order` columns, with an approval flag and drop step.

    An event at the final step counts as approval regardless of status, unless `require_success`
    is set. A user who restarts afterwards counts as dropped. Supports streaming DataFrames.
    """
    output_columns = [*USER_KEY, "event_id", *_EVENT_STATE_COLUMNS]
    candidates = events.filter(HAS_USER).selectExpr(
        *dict.fromkeys([*output_columns, *order])
    )
    is_approved = f"{IS_APPROVAL} AND {SUCCEEDED}" if require_success else IS_APPROVAL
    return last_per_key(candidates, USER_KEY, order).selectExpr(
        *output_columns,
        f"{flag(is_approved)} AS is_approved",
        f"IF({is_approved}, NULL, kyc_step) AS drop_step",
    )


def last_known_state(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each column's last non-null value per user. A row may combine several events.

    Events are ordered by session start (nulls last), then by event id. They are pre-aggregated
    per session, so both sides of the join have one row per key.
    """
    state_columns = (
        "kyc_step",
        "status",
        "error_code",
        "duration_seconds",
        "retry_count",
    )
    cleaned = derive(
        events.filter(HAS_USER), kyc_step=value_if(is_in("kyc_step", STEPS), "kyc_step")
    )
    latest_aggs = {
        name: f"max({value_if(f'{name} IS NOT NULL', f'(event_id, {name} AS value)')})"
        for name in state_columns
    }
    per_session = summarise(
        cleaned, SESSION_KEYS, event_id="max(event_id)", **latest_aggs
    )
    session_order = ("session_start IS NULL", "session_start")
    return summarise(
        join_rollups(per_session, [sessions], SESSION_KEYS),
        USER_KEY,
        event_id=last_non_null("event_id", *session_order),
        session_id=last_non_null("session_id", *session_order, "event_id"),
        session_start="max(session_start)",
        **{
            name: f"{last_non_null(name, *session_order)}.value"
            for name in state_columns
        },
    )


def users_skipping_step(
    events: DataFrame, skipped_step: str = STEPS[0], reached_step: str = STEPS[1]
) -> DataFrame:
    """Return the users who reached `reached_step` without ever passing `skipped_step`."""
    step_counts = summarise(
        filter_by_steps(events.filter(HAS_USER), (skipped_step, reached_step)),
        USER_KEY,
        arrivals=f"count_if(kyc_step = {literal(reached_step)})",
        passes=f"count_if(kyc_step = {literal(skipped_step)} AND {SUCCEEDED})",
    )
    return step_counts.filter("arrivals > 0 AND passes = 0").select(*USER_KEY)


def user_journeys(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return all events for the given distinct users, numbered by session id, then event id."""
    user_events = lookup(
        events, users.select(*USER_KEY), USER_KEY, "left_semi", row_id="event_id"
    )
    deduplicated = deduplicate_events(user_events, *USER_KEY, *_EVENT_STATE_COLUMNS)
    numbered = with_row_number(
        deduplicated,
        USER_KEY,
        [F.asc_nulls_last("session_id"), "event_id"],
        "journey_no",
    )
    return numbered.selectExpr(
        "event_id", *USER_KEY, "journey_no", *_EVENT_STATE_COLUMNS
    )


def step_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from each step and status to the next event, including entries and exits.

    `move_share` is a percentage of all transitions from that step and status. Values are not
    validated, so unknown steps appear in the output. A same-session transition requires a
    non-null session id.
    """
    user_events = derive(
        deduplicate_events(events.filter(HAS_USER), *USER_KEY, *_EVENT_STATE_COLUMNS),
        **{name: fill_null(name, UNKNOWN) for name in ("kyc_step", "status")},
    )
    with_next = with_next_value(
        user_events, USER_KEY, "event_id", "struct(session_id, kyc_step)"
    )
    outgoing_type = """CASE WHEN next IS NULL THEN 'exit'
        WHEN next.session_id = session_id THEN 'same_session' ELSE 'other_session' END"""
    transition_exprs = {
        "move_type": f"IF(enters, 'entry', {outgoing_type})",
        "from_step": f"IF(enters, '{BOUNDARY_STATE}', kyc_step)",
        "from_status": f"IF(enters, '{BOUNDARY_STATE}', status)",
        "to_step": f"IF(enters, kyc_step, {fill_null('next.kyc_step', BOUNDARY_STATE)})",
    }
    transitions = derive(
        with_next, enters="explode(IF(is_first, array(true, false), array(false)))"
    )
    counts = summarise(
        derive(transitions, **transition_exprs),
        [*transition_exprs],
        move_count="count(*)",
        user_count="count(DISTINCT user_id)",
    )
    with_totals = with_group_totals(
        counts, ["from_step", "from_status"], all_moves="sum(move_count)"
    )
    share = percent("move_count", "all_moves")
    return with_totals.selectExpr(*counts.columns, f"{share} AS move_share")


def effort_to_approval(events: DataFrame) -> DataFrame:
    """Aggregate each approved user's events up to and including their first approval."""
    approvals = summarise(
        events.filter(f"{HAS_USER} AND {IS_APPROVAL}"),
        USER_KEY,
        approval_event_id="min(event_id)",
    )
    user_events = lookup(events, approvals, USER_KEY, "inner", row_id="event_id")
    events_to_approval = user_events.filter("event_id <= approval_event_id")
    deduplicated = deduplicate_events(
        events_to_approval,
        *approvals.columns,
        "session_id",
        "status",
        "retry_count",
        "duration_seconds",
    )
    return summarise(
        deduplicated,
        approvals.columns,
        steps_to_approval="count(*)",
        session_count="count(DISTINCT session_id)",
        failed_events=f"count_if({FAILED})",
        retried_events="count_if(retry_count > 0)",
        seconds_to_verify="sum(duration_seconds)",
    )
