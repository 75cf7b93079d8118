"""Account activation and health.

Events, deals and users are each aggregated to one row per account before joining to accounts.
This avoids skew: a large account is partially aggregated across tasks and joins as a single row.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from funnelhouse.functions.dates import (
    date_key,
    rounded_days,
    rounded_hours,
    within_days,
)
from funnelhouse.functions.logic import (
    all_not_null,
    case_when,
    flag,
    literal,
    is_in,
    value_if,
)
from funnelhouse.functions.numbers import rounded_percent
from funnelhouse.operators.joins import join_rollups, daily_sums_in_window
from funnelhouse.operators.relational import derive, stack, summarise
from funnelhouse.warehouse.events import IS_CORE, is_event
from funnelhouse.warehouse.vocabulary import CORE_NAMES, FEATURE_FLAGS, LOGIN

ACCOUNT_KEY = ["account_id"]
ACTIVATION_DAYS = 7
ACTIVE_USER_DAYS = 30
SIGNUP_WINDOW_DAYS = 14

# The engagement score has four components of up to 25 points. Points are counted in sixths, so
# every score is an integer and comparisons with the band thresholds are exact.
SCORE_SCALE = 6
MAX_COMPONENT_POINTS = 25
USERS_FOR_FULL_POINTS = 5
FEATURES_FOR_FULL_POINTS = 6
RECENCY_POINTS = {7: 25, 30: 12}
HEALTH_THRESHOLDS = {"Green": 70, "Amber": 40}

# Funnel stages from highest to lowest, each with the condition an account must meet.
FUNNEL_STAGES = {
    "5 — Full Adoption": "has_enabled_automation = 1",
    "4 — Pipeline Active": "has_moved_stage = 1",
    "3 — Activity Logged": "has_logged_activity = 1",
    "2 — Deal Created": "has_created_deal = 1",
    "1 — Logged In": "first_login_at IS NOT NULL",
    "0 — No Activity": "true",
}
RISK_BANDS = {
    "No Activity": "days_since_last_core_event IS NULL",
    "Active (<14d)": "days_since_last_core_event <= 13",
    "At Risk (14-30d)": "days_since_last_core_event <= 30",
    "Churning (30d+)": "true",
}

MILESTONE_COLUMNS = (
    "first_login_at",
    "first_core_event_at",
    "first_core_event_name",
    "last_core_event_at",
    "last_any_event_at",
    "total_event_count",
    *FEATURE_FLAGS.values(),
    "distinct_features_used",
    "hours_to_first_login",
    "hours_to_first_core_event",
    "is_activated_7d",
    "is_activated_14d",
    "days_since_last_core_event",
)
SEAT_AND_DEAL_COLUMNS = (
    "active_users_30d",
    "total_deals",
    "open_deals",
    "won_deals",
    "total_pipeline_eur",
    "total_users_provisioned",
    "active_users_total",
    "admin_user_count",
    "seat_utilisation_rate",
)
FACT_ACTIVATION_COLUMNS = (
    "account_id",
    "account_name",
    "segment",
    "acquisition_channel",
    "country_code",
    "region",
    "account_status",
    "is_churned",
    "trial_start_date",
    "trial_end_date",
    "is_trial_date_missing",
    "cohort_month",
    "account_created_at",
    *MILESTONE_COLUMNS,
    *SEAT_AND_DEAL_COLUMNS,
    "engagement_score_raw",
    "health_band",
    "activity_risk_band",
    "activation_funnel_stage",
)


def aggregate_by_account(df: DataFrame, /, **measures: str) -> DataFrame:
    """Aggregate by account, excluding rows with a null account_id."""
    return summarise(df.filter("account_id IS NOT NULL"), ACCOUNT_KEY, **measures)


def _milestone_aggregates() -> dict[str, tuple[str, str]]:
    """Define each milestone as the min or max of an expression, unaffected by duplicates or order.

    Tracking a first timestamp per core event name, instead of one (timestamp, name) pair, keeps the
    aggregation buffer fixed-width, so Spark uses hash aggregation instead of sort aggregation.
    """

    def timestamp_if(condition: str) -> str:
        return value_if(condition, "event_timestamp")

    return {
        "first_login_at": ("min", timestamp_if(is_event(LOGIN))),
        **{
            f"first_{n}": ("min", timestamp_if(f"{IS_CORE} AND {is_event(n)}"))
            for n in CORE_NAMES
        },
        "last_core_event_at": ("max", timestamp_if(IS_CORE)),
        "last_any_event_at": ("max", "event_timestamp"),
        **{
            flag_col: ("max", flag(is_event(name)))
            for name, flag_col in FEATURE_FLAGS.items()
        },
    }


def _with_first_core_event(milestones: DataFrame, *extra_cols: str) -> DataFrame:
    earliest = f"least({', '.join(f'first_{name}' for name in CORE_NAMES)})"
    first_event_cases = {
        name: f"first_{name} = {earliest}" for name in sorted(CORE_NAMES)
    }
    return milestones.selectExpr(
        *ACCOUNT_KEY,
        "first_login_at",
        f"{earliest} AS first_core_event_at",
        f"{case_when(first_event_cases)} AS first_core_event_name",
        "last_core_event_at",
        "last_any_event_at",
        *FEATURE_FLAGS.values(),
        *extra_cols,
    )


def event_milestones(events: DataFrame) -> DataFrame:
    """Return each account's first and last key events and feature usage. Supports streaming."""
    measures = {
        name: f"{agg}({expr})" for name, (agg, expr) in _milestone_aggregates().items()
    }
    return _with_first_core_event(aggregate_by_account(events, **measures))


def event_totals(events: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate event facts into per-account milestones and event, feature and active user counts.

    For two distinct counts Spark would expand every event into three rows. Instead, events are
    grouped by recently active user, tracked features are counted from their flags, and only the
    rare untracked event gets a second row, which is grouped by event name.
    """
    window_start = date_key(literal(as_of - timedelta(days=ACTIVE_USER_DAYS)))
    recent_user = value_if(f"event_date_sk >= {window_start}", "user_id")
    is_tracked = is_in("event_name_canonical", [LOGIN, *FEATURE_FLAGS])
    exploded = derive(
        events.filter("account_id IS NOT NULL"),
        by_name=f"explode(IF({is_tracked}, array(false), array(false, true)))",
    )
    pre_aggregated = summarise(
        derive(exploded, member=f"IF(by_name, event_name_canonical, {recent_user})"),
        [*ACCOUNT_KEY, "by_name", "member"],
        **{
            name: f"{agg}({expr})"
            for name, (agg, expr) in _milestone_aggregates().items()
        },
        events="sum(event_count)",
    )
    tracked_features = " + ".join(
        f"max({flag_col})" for flag_col in FEATURE_FLAGS.values()
    )
    counts = {
        "total_event_count": f"sum({value_if('NOT by_name', 'events')})",
        "distinct_features_used": f"{tracked_features} + count_if(by_name)",
        "active_users_30d": f"count({value_if('NOT by_name', 'member')})",
    }
    milestones = {
        name: f"{agg}({name})" for name, (agg, _) in _milestone_aggregates().items()
    }
    return _with_first_core_event(
        aggregate_by_account(pre_aggregated, **milestones, **counts), *counts
    )


def deal_totals(deals: DataFrame) -> DataFrame:
    """Count each account's deals by outcome, with euro totals if `amount_eur` is present."""
    amount_measures = {
        "total_pipeline_eur": "sum(amount_eur)",
        "won_eur": f"sum({value_if('is_won = 1', 'amount_eur')})",
        "open_eur": f"sum({value_if('is_open = 1', 'amount_eur')})",
    }
    return aggregate_by_account(
        deals,
        total_deals="count(*)",
        open_deals="sum(is_open)",
        won_deals="sum(is_won)",
        lost_deals="sum(is_lost)",
        max_days_since_stage_change="max(days_since_stage_change)",
        **(amount_measures if "amount_eur" in deals.columns else {}),
    )


def with_activity(accounts: DataFrame, events: DataFrame, as_of: datetime) -> DataFrame:
    """Add each account's event totals and time to activation.

    Totals are null for an account without events, except active_users_30d. A core event before
    the trial starts also counts as activation, with negative hours.
    """
    return derive(
        join_rollups(accounts, [event_totals(events, as_of)], ACCOUNT_KEY),
        active_users_30d="coalesce(active_users_30d, 0)",
        hours_to_first_login=rounded_hours("trial_start_date", "first_login_at"),
        hours_to_first_core_event=rounded_hours(
            "trial_start_date", "first_core_event_at"
        ),
        is_activated_7d=flag(activated_within_condition(ACTIVATION_DAYS)),
        is_activated_14d=flag(activated_within_condition(2 * ACTIVATION_DAYS)),
        days_since_last_core_event=rounded_days("last_core_event_at", literal(as_of)),
    )


def activated_within_condition(days: int) -> str:
    """Return a SQL condition that the first core event is at most `days` days after trial start."""
    return within_days("trial_start_date", "first_core_event_at", days)


def with_deal_totals(accounts: DataFrame, deals: DataFrame) -> DataFrame:
    """Add each account's deal totals, null if it has no deals."""
    return join_rollups(accounts, [deal_totals(deals)], ACCOUNT_KEY)


def with_seat_counts(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Add seat counts and seat utilisation to accounts that already have activity columns."""
    seats = aggregate_by_account(
        users,
        total_users_provisioned="count(*)",
        active_users_total="count_if(user_status = 'active')",
        admin_user_count="sum(is_admin)",
    )
    utilisation = rounded_percent("active_users_30d", "total_users_provisioned")
    return derive(
        join_rollups(accounts, [seats], ACCOUNT_KEY), seat_utilisation_rate=utilisation
    )


def engagement_score_components(as_of: datetime) -> dict[str, str]:
    """Return SQL expressions for the four engagement score components, in sixths of a point."""
    max_score = MAX_COMPONENT_POINTS * SCORE_SCALE

    def capped_score(count_col: str, cap: int) -> str:
        return f"({max_score} * least(coalesce({count_col}, 0), {cap}) DIV {cap})"

    recency = {
        points * SCORE_SCALE: within_days("last_any_event_at", literal(as_of), days)
        for days, points in RECENCY_POINTS.items()
    }
    return {
        "active_users": capped_score("active_users_30d", USERS_FOR_FULL_POINTS),
        "feature_breadth": capped_score(
            "distinct_features_used", FEATURES_FOR_FULL_POINTS
        ),
        "open_deal": capped_score("open_deals", 1),
        "recency": case_when(recency, otherwise=0),
    }


def with_health(accounts: DataFrame, as_of: datetime) -> DataFrame:
    """Add the engagement score, bands and funnel stage. Requires activity and deal columns."""
    scored = derive(
        accounts, score_sixths=" + ".join(engagement_score_components(as_of).values())
    )
    band_cases = {
        label: f"score_sixths >= {threshold * SCORE_SCALE}"
        for label, threshold in HEALTH_THRESHOLDS.items()
    }
    return derive(
        scored,
        engagement_score_raw=f"score_sixths / {SCORE_SCALE}D",
        health_band=case_when(
            {"Churned": "is_churned = 1", **band_cases}, otherwise="Red"
        ),
        activity_risk_band=case_when(RISK_BANDS),
        activation_funnel_stage=case_when(FUNNEL_STAGES),
    )


def account_health(
    accounts: DataFrame, events: DataFrame, deals: DataFrame, as_of: datetime
) -> DataFrame:
    """Add activity, deal and health metrics to accounts: the activation fact minus seat counts."""
    return with_health(
        with_deal_totals(with_activity(accounts, events, as_of), deals), as_of
    )


def fact_account_activation(
    accounts: DataFrame,
    users: DataFrame,
    deals: DataFrame,
    events: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build one fact row per account from the account and user dimensions, deals and events."""
    health = account_health(accounts, events, deals, as_of)
    return with_seat_counts(health, users).selectExpr(*FACT_ACTIVATION_COLUMNS)


def two_signal_activation(
    accounts: DataFrame,
    events: DataFrame,
    deals: DataFrame,
    days: int = SIGNUP_WINDOW_DAYS,
) -> DataFrame:
    """Flag accounts that both had a deal-related event and created a deal within `days` of signup.

    The window is inclusive at both ends. The activation date is the later of the two signals'
    first dates.
    """
    signals = stack(
        [
            events.filter("deal_id IS NOT NULL").selectExpr(
                "account_id", "event_date AS day", "event_count AS events"
            ),
            deals.selectExpr("account_id", "created_date AS day", "1 AS deals"),
        ]
    )
    signups = accounts.selectExpr(*ACCOUNT_KEY, "date(created_at) AS start_date")
    window_totals = aggregate_by_account(
        daily_sums_in_window(signals, signups, ACCOUNT_KEY, days),
        first_core_event_date=f"min({value_if('events > 0', 'day')})",
        first_deal_date=f"min({value_if('deals > 0', 'day')})",
        early_events="sum(events)",
        early_deals="sum(deals)",
    )
    date_cols = ("first_core_event_date", "first_deal_date")
    activation_date = value_if(
        all_not_null(date_cols), f"greatest({', '.join(date_cols)})"
    )
    return join_rollups(signups, [window_totals], ACCOUNT_KEY).selectExpr(
        *ACCOUNT_KEY,
        "start_date AS created_date",
        *date_cols,
        f"{activation_date} AS activation_date",
        f"{all_not_null(date_cols)} AS is_activated",
        f"datediff({activation_date}, start_date) AS time_to_value_days",
        f"coalesce(early_events, 0) AS core_events_in_first_{days:d}_days",
        f"coalesce(early_deals, 0) AS deals_in_first_{days:d}_days",
    )
