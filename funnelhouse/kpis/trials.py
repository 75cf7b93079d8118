"""Trial account KPIs: activation rate, time to activation and conversion to paid."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from funnelhouse.functions.aggregates import first_value_by
from funnelhouse.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    elapsed_seconds,
)
from funnelhouse.functions.logic import literal, literals, value_if
from funnelhouse.functions.numbers import percent
from funnelhouse.operators.distributions import describe
from funnelhouse.operators.joins import join_rollups
from funnelhouse.operators.relational import derive, reusable, summarise
from funnelhouse.operators.reshape import (
    ALL,
    SLICE_COLUMNS,
    melt,
    explode_slices,
    summarise_slices,
)
from funnelhouse.warehouse.activation import (
    ACCOUNT_KEY,
    ACTIVATION_DAYS,
    activated_within_condition,
    aggregate_by_account,
)
from funnelhouse.warehouse.events import IS_CORE, is_event
from funnelhouse.warehouse.star import IS_ACTIVE_ACCOUNT
from funnelhouse.warehouse.vocabulary import CORE_NAMES, LOGIN

ACTIVATION_STEPS = (LOGIN, *CORE_NAMES)
HAS_TRIAL = "trial_start_date IS NOT NULL"
FIRST_CORE_EVENT = f"min({value_if(IS_CORE, 'event_timestamp')})"

# Minimum activation rate (percent) and exclusive upper bound on the median hours to activation.
TARGET_ACTIVATION_RATE = 65
TARGET_MEDIAN_HOURS = 24

_SECONDS_TO_CORE_ACTION = elapsed_seconds("trial_start_date", "first_core_event_at")
_HOURS_TO_CORE_ACTION = f"double({_SECONDS_TO_CORE_ACTION}) / {SECONDS_PER_HOUR}"


def trials_with_first_core_action(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Return trial accounts with `first_core_event_at`, which is null if they have no core event."""
    first_core_events = aggregate_by_account(
        events.filter(IS_CORE), first_core_event_at="min(event_timestamp)"
    )
    return join_rollups(accounts.filter(HAS_TRIAL), [first_core_events], ACCOUNT_KEY)


def trial_activation_rate(
    accounts: DataFrame,
    events: DataFrame,
    by: Sequence[str] = ("segment", "acquisition_channel", "country_code", "industry"),
    days: int = ACTIVATION_DAYS,
) -> DataFrame:
    """Compute the percentage of trial accounts with a core event within `days` of the trial start."""
    activated_count = f"count_if({activated_within_condition(days)})"
    return summarise_slices(
        trials_with_first_core_action(accounts, events),
        by,
        trial_accounts="count(*)",
        activated_accounts=activated_count,
        activation_rate=percent(activated_count, "count(*)"),
    )


def time_to_first_core_action(
    accounts: DataFrame,
    events: DataFrame,
    by: Sequence[str] = ("segment", "acquisition_channel", "industry"),
    days: int = ACTIVATION_DAYS,
) -> DataFrame:
    """Compute exact quartiles of the hours to the first core event for activated accounts."""
    activated = trials_with_first_core_action(accounts, events).filter(
        activated_within_condition(days)
    )
    activation_hours = activated.selectExpr(*by, f"{_HOURS_TO_CORE_ACTION} AS hours")
    quartiles = {"p25_hours": 0.25, "median_hours": 0.5, "p75_hours": 0.75}
    stats = describe(
        explode_slices(activation_hours, by), SLICE_COLUMNS, "hours", quartiles
    )
    return stats.selectExpr(
        *SLICE_COLUMNS, "value_count AS activated_accounts", *quartiles
    )


def activation_targets(
    accounts: DataFrame,
    events: DataFrame,
    by: Sequence[str] = (
        ALL,
        "segment",
        "acquisition_channel",
        "industry",
        "cohort_month",
    ),
    target_rate: int = TARGET_ACTIVATION_RATE,
    target_median_hours: float = TARGET_MEDIAN_HOURS,
) -> DataFrame:
    """Check each slice against the activation rate and speed targets, and report its account shortfall."""
    hours_expr = value_if(
        activated_within_condition(ACTIVATION_DAYS), _HOURS_TO_CORE_ACTION
    )
    select_exprs = [*(name for name in by if name != ALL), f"{hours_expr} AS hours"]
    activation_hours = explode_slices(
        reusable(
            trials_with_first_core_action(accounts, events).selectExpr(*select_exprs)
        ),
        by,
    )
    counts = summarise(
        activation_hours,
        SLICE_COLUMNS,
        trial_accounts="count(*)",
        activated_accounts="count(hours)",
    )
    medians = describe(activation_hours, SLICE_COLUMNS, "hours", {"median_hours": 0.5})
    required_accounts = f"({target_rate:d} * trial_accounts + 99) DIV 100"
    return derive(
        join_rollups(
            counts, [medians.select(*SLICE_COLUMNS, "median_hours")], SLICE_COLUMNS
        ),
        activation_rate=percent("activated_accounts", "trial_accounts"),
        accounts_short=f"greatest({required_accounts} - activated_accounts, 0)",
        meets_rate_target=f"activated_accounts >= {required_accounts}",
        meets_speed_target=f"coalesce(median_hours < {literal(target_median_hours)}, false)",
    )


def step_completion_aggs(steps: Sequence[str] = ACTIVATION_STEPS) -> dict[str, str]:
    """Build a boolean `took_<step>` aggregate over an account's events for each step."""
    return {f"took_{step}": f"bool_or({is_event(step)})" for step in steps}


def activation_funnel(
    accounts: DataFrame,
    events: DataFrame,
    by: Sequence[str] = (),
    steps: Sequence[str] = ACTIVATION_STEPS,
) -> DataFrame:
    """Compute the percentage of trial accounts that ever completed each step, in any order.

    If `by` is given, return one funnel for each combination of those account columns.
    """
    totals = summarise(
        join_rollups(
            accounts.filter(HAS_TRIAL),
            [aggregate_by_account(events, **step_completion_aggs(steps))],
            ACCOUNT_KEY,
        ),
        by,
        trial_accounts="count(*)",
        **{step: f"count_if(took_{step})" for step in steps},
    )
    step_counts = melt(
        totals, "step_no", "accounts_with_event", dict(enumerate(steps, 1))
    )
    return step_counts.selectExpr(
        *by,
        f"elt(step_no, {literals(steps)}) AS step_name",
        "step_no",
        "accounts_with_event",
        "trial_accounts",
        f"{percent('accounts_with_event', 'trial_accounts')} AS completion_rate",
    )


def first_touch_outcomes(
    accounts: DataFrame,
    events: DataFrame,
    by: Sequence[str] = ("event_name_canonical", "platform"),
) -> DataFrame:
    """Compute trial activation and churn rates, sliced by the `by` columns of each account's first event."""
    first_touches = aggregate_by_account(
        events.filter("event_timestamp IS NOT NULL"),
        **{name: first_value_by(name, "event_timestamp") for name in by},
        first_core_event_at=FIRST_CORE_EVENT,
    )
    trials = accounts.filter(HAS_TRIAL).select(
        *ACCOUNT_KEY, "trial_start_date", "is_churned"
    )
    return summarise_slices(
        trials.join(first_touches, ACCOUNT_KEY),
        by,
        trial_accounts="count(*)",
        activation_rate=percent(
            f"count_if({activated_within_condition(ACTIVATION_DAYS)})", "count(*)"
        ),
        churn_rate=percent("sum(is_churned)", "count(*)"),
    )


def trial_outcome_conditions(as_of: datetime) -> tuple[str, str]:
    """Return SQL predicates for started trials and converted trials (ended, account still active)."""
    started = f"trial_start_date <= {literal(as_of)}"
    return (
        started,
        f"{started} AND trial_end_date < {literal(as_of)} AND {IS_ACTIVE_ACCOUNT}",
    )


def trial_conversion(
    accounts: DataFrame,
    as_of: datetime,
    by: Sequence[str] = (
        "acquisition_channel",
        "segment",
        "country_code",
        "cohort_month",
    ),
) -> DataFrame:
    """Compute the paid conversion rate of started trials. Ongoing trials count as not converted."""
    started, converted = trial_outcome_conditions(as_of)
    return summarise_slices(
        accounts.filter(started),
        by,
        trials_started="count(*)",
        converted_accounts=f"count_if({converted})",
        conversion_rate=percent(f"count_if({converted})", "count(*)"),
    )


def activation_window_calibration(
    accounts: DataFrame, events: DataFrame, as_of: datetime, max_window_days: int = 30
) -> DataFrame:
    """Measure how well activation predicts conversion for each window up to `max_window_days`."""
    ended_trials = accounts.filter(f"trial_end_date < {literal(as_of)}")
    trials = trials_with_first_core_action(ended_trials, events).selectExpr(
        f"ceil(double({_SECONDS_TO_CORE_ACTION}) / {SECONDS_PER_DAY}) AS days_needed",
        f"{IS_ACTIVE_ACCOUNT} AS has_converted",
    )
    window_structs = ", ".join(
        f"struct({days} AS window_days, count_if(days_needed <= {days}) AS activated_accounts, "
        f"count_if(days_needed <= {days} AND has_converted) AS activated_converted)"
        for days in range(1, max_window_days + 1)
    )
    totals = summarise(
        trials,
        [],
        trial_accounts="count(*)",
        converted="count_if(has_converted)",
        windows=f"array({window_structs})",
    )
    non_activated_conversion = percent(
        "converted - activated_converted", "trial_accounts - activated_accounts"
    )
    return totals.selectExpr("*", "inline(windows)").selectExpr(
        "window_days",
        "trial_accounts",
        "activated_accounts",
        "activated_converted",
        f"{percent('activated_converted', 'activated_accounts')} AS conversion_if_activated",
        f"{non_activated_conversion} AS conversion_if_not",
    )
