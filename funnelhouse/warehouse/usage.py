"""Usage aggregates that separate core-value events from surface (non-core) activity.

These functions expect the event fact in the form returned by `event_activity` or `stored_activity`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.dates import month_key, week_start
from funnelhouse.functions.logic import flag, literal, is_in, value_if
from funnelhouse.functions.numbers import ratio
from funnelhouse.operators.joins import join_rollups, densify
from funnelhouse.operators.relational import derive, scalar, stack, summarise
from funnelhouse.operators.reshape import melt
from funnelhouse.warehouse.calendars import PERIODS
from funnelhouse.warehouse.star import dim_event_type
from funnelhouse.warehouse.vocabulary import TYPE_BY_SPELLING, UNMAPPED, Spellings

ALL_EVENTS = "sum(event_count)"
CORE_EVENTS = "sum(event_count * is_core_event)"
SURFACE_EVENTS = "sum(event_count * (1 - is_core_event))"


def daily_user_usage(events: DataFrame) -> DataFrame:
    """Count core and surface events per user and day, across all accounts."""
    return summarise(
        events.filter("user_id IS NOT NULL"),
        ["user_id", "event_date"],
        core_value_events=CORE_EVENTS,
        surface_events=SURFACE_EVENTS,
        is_value_active=flag(f"{CORE_EVENTS} > 0"),
    )


def weekly_account_usage(events: DataFrame) -> DataFrame:
    """Aggregate usage per account and week, with the share of active users who had a core event."""
    group_keys = ["account_id", "week_start"]
    with_week = derive(
        events.filter("account_id IS NOT NULL"), week_start=week_start("event_date")
    )
    # Pre-aggregate per user with a weekday bitmask to get three distinct counts without an Expand.
    per_user = summarise(
        with_week,
        [*group_keys, "user_id"],
        core=CORE_EVENTS,
        surface=SURFACE_EVENTS,
        weekdays="bit_or(shiftleft(1, weekday(event_date)))",
    )
    totals = summarise(
        per_user,
        group_keys,
        core_value_events="sum(core)",
        surface_events="sum(surface)",
        active_days="bigint(bit_count(bit_or(weekdays)))",
        active_users="count(user_id)",
        value_users=f"count({value_if('core > 0', 'user_id')})",
    )
    return derive(totals, value_user_ratio=ratio("value_users", "active_users"))


def event_type_usage(
    events: DataFrame, spellings: Spellings = TYPE_BY_SPELLING
) -> DataFrame:
    """Return the event type dimension with usage counts. Unknown event names count as unmapped."""
    key = "event_name_canonical"
    is_known = is_in(
        key, sorted({event_type.name for event_type in spellings.values()})
    )
    normalised = derive(events, **{key: f"IF({is_known}, {key}, '{UNMAPPED.name}')"})
    # Spark replicates every row for each distinct count, so pre-aggregate per user first.
    counts = summarise(
        summarise(normalised, [key, "account_id", "user_id"], event_count=ALL_EVENTS),
        [key],
        event_count=ALL_EVENTS,
        account_count="count(DISTINCT account_id)",
        user_count="count(DISTINCT user_id)",
    )
    return densify(dim_event_type(events.sparkSession, spellings), counts, [key])


def daily_activity(
    calendar: DataFrame, events: DataFrame, deals: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the date dimension with daily counts of events, new deals and new accounts."""
    activity = stack(
        [
            events.selectExpr("event_date_sk AS date_sk", "event_count"),
            deals.selectExpr("created_date_sk AS date_sk", "1 AS deals_created"),
            accounts.selectExpr(
                "account_created_date_sk AS date_sk", "1 AS accounts_created"
            ),
        ]
    )
    sum_exprs = {name: f"sum({name})" for name in activity.columns if name != "date_sk"}
    return densify(calendar, summarise(activity, ["date_sk"], **sum_exprs), ["date_sk"])


def _sums_per_period(
    df: DataFrame,
    periods: DataFrame,
    date_col: str,
    keys: Sequence[str],
    /,
    **exprs: str,
) -> DataFrame:
    """Sum each expression per period_name and `keys`, over rows whose `date_col` is in the period.

    Periods overlap, so each is aggregated into its own column and then unpivoted into rows.
    """
    bounds = ", ".join(
        f"max({value_if(f'period_name = {literal(name)}', bound)}) AS {name}_{bound}"
        for name in PERIODS
        for bound in ("first_date", "last_date")
    )
    sums = {}
    for name in PERIODS:
        in_period = (
            f"{date_col} BETWEEN bounds.{name}_first_date AND bounds.{name}_last_date"
        )
        fields = ", ".join(
            f"sum({value_if(in_period, sql)}) AS {n}" for n, sql in exprs.items()
        )
        sums[name] = f"struct({fields})"
    wide = summarise(
        df.withColumn("bounds", scalar(periods, f"struct({bounds})")), keys, **sums
    )
    long = melt(wide, "period_name", "sums", {name: name for name in PERIODS})
    return long.select("period_name", *keys, "sums.*")


def period_totals(periods: DataFrame, events: DataFrame, deals: DataFrame) -> DataFrame:
    """Aggregate usage and new deals per reporting period. Rows count in every matching period."""
    period_key = ["period_name"]
    # The stored fact table is partitioned by month, so this bound prunes older partitions.
    first_month = scalar(periods, month_key("min(first_date)"))
    per_user = _sums_per_period(
        events.filter(F.col("event_year_month") >= first_month),
        periods,
        "event_date",
        ["account_id", "user_id"],
        events="event_count",
        core="event_count * is_core_event",
    )
    usage = summarise(
        per_user.filter("events > 0"),
        period_key,
        event_count="sum(events)",
        core_events="sum(core)",
        active_users="count(DISTINCT user_id)",
        active_accounts="count(DISTINCT account_id)",
    )
    deal_totals = _sums_per_period(
        deals, periods, "created_date", [], deals_created="1", created_eur="amount_eur"
    )
    totals = join_rollups(
        densify(periods, usage, period_key), [deal_totals], period_key
    )
    return derive(totals, deals_created="coalesce(deals_created, 0)")
