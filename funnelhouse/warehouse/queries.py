"""Warehouse tables and data quality reports, computed directly from the staging tables."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.operators.keys import check_relationships
from funnelhouse.sources.schemas import STAGE_PREFIX
from funnelhouse.sources.tables import InputFolder, Source, open_tables
from funnelhouse.warehouse import (
    activation,
    calendars,
    events,
    quality,
    rates,
    star,
    usage,
)
from funnelhouse.warehouse.model import DEFAULT_AS_OF, Warehouse
from funnelhouse.warehouse.vocabulary import Spellings


def _staged_events(spark: SparkSession, source: Source) -> DataFrame:
    return open_tables(spark, source)["stage_product_events"]


def _from_staged_events(
    spark: SparkSession,
    source: Source,
    report: Callable[[DataFrame, Spellings], DataFrame],
) -> DataFrame:
    return report(
        _staged_events(spark, source), Warehouse.read(spark, source).spellings
    )


def _stage_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    tables = open_tables(spark, source)
    read_table = tables.as_stored if isinstance(tables, InputFolder) else tables.get
    return {name: read_table(name) for name in tables if name.startswith(STAGE_PREFIX)}


def clean_geography(spark: SparkSession, source: Source) -> DataFrame:
    """Return one normalised row per country code across all geography batches."""
    return Warehouse.read(spark, source).clean_geography


def clean_accounts(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return current accounts with normalised text, quality flags, age and trial duration."""
    return Warehouse.read(spark, source, as_of).clean_accounts


def clean_users(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return current users with normalised text, quality flags and recency."""
    return Warehouse.read(spark, source, as_of).clean_users


def clean_deals(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return current deals with EUR amounts, durations, and outcome and quality flags."""
    return Warehouse.read(spark, source, as_of).clean_deals


def clean_product_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-test events with IDs, dates, canonical names and quality flags."""
    return _from_staged_events(spark, source, events.clean_product_events)


def event_name_mapping(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct event name and its row count, to help identify unmapped names."""
    return _from_staged_events(spark, source, events.event_name_mapping)


def deals_at_historic_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compare deal values at historical and current exchange rates to show the FX impact."""
    warehouse = Warehouse.read(spark, source)
    return rates.value_at_historic_rates(
        warehouse.priced_deals, warehouse.tables["currency_rates"]
    )


def dim_account(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the account dimension with geography, churn and trial flags, and signup cohort."""
    return Warehouse.read(spark, source, as_of).dim_account


def dim_user(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the user dimension with the segment, channel and geography of each user's account."""
    return Warehouse.read(spark, source, as_of).dim_user


def fact_deals(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the deal fact table with date keys and defaults for missing foreign keys."""
    return Warehouse.read(spark, source, as_of).fact_deals


def fact_product_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return the event fact table, deduplicated to one row per dated event."""
    return _from_staged_events(spark, source, events.fact_product_events)


def account_milestones(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each account's first and last key events, features used and time to activation."""
    warehouse = Warehouse.read(spark, source, as_of)
    account_activity = activation.with_activity(
        warehouse.accounts, warehouse.activity, as_of
    )
    return account_activity.selectExpr("account_id", *activation.MILESTONE_COLUMNS)


def account_seats_and_deals(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each account's recently active users, seats, seat utilisation and deal totals."""
    warehouse = Warehouse.read(spark, source, as_of)
    account_activity = activation.with_activity(
        warehouse.accounts, warehouse.activity, as_of
    )
    with_seats = activation.with_seat_counts(account_activity, warehouse.users)
    return activation.with_deal_totals(with_seats, warehouse.fact_deals).selectExpr(
        "account_id", *activation.SEAT_AND_DEAL_COLUMNS, "max_days_since_stage_change"
    )


def fact_account_activation(
    spark: SparkSession, source: Source, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return milestones, seats, deals, engagement score, health and funnel stage per account."""
    return Warehouse.read(spark, source, as_of).fact_account_activation


def event_type_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the event type dimension with event, account and user counts per type."""
    warehouse = Warehouse.read(spark, source)
    return usage.event_type_usage(warehouse.activity, warehouse.spellings)


def calendar_daily_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date dimension with daily event, new deal and new account counts.

    Days with no activity are included.
    """
    warehouse = Warehouse.read(spark, source)
    return usage.daily_activity(
        calendars.dim_date(spark),
        warehouse.activity,
        warehouse.dated_deals,
        warehouse.accounts,
    )


def rolling_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reporting calendar, from two years before the latest load to one year after."""
    return calendars.rolling_calendar(
        calendars.latest_load_date(_staged_events(spark, source))
    )


def period_to_date_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return usage and new deal totals for MTD, QTD, YTD and trailing-month periods."""
    warehouse = Warehouse.read(spark, source)
    load_date = calendars.latest_load_date(warehouse.tables["stage_product_events"])
    deals = star.dated_deals(warehouse.priced_deals)
    return usage.period_totals(
        calendars.reporting_periods(load_date), warehouse.activity, deals
    )


def stage_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact row count and latest load for every staging table in the source."""
    return quality.inventory(_stage_tables(spark, source))


def stage_load_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compare row counts of consecutive staged batches to detect partial or duplicate loads."""
    return quality.load_history(_stage_tables(spark, source))


def constraint_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate or missing keys, undated facts and conflicting current exchange rates."""
    return quality.constraint_violations(open_tables(spark, source))


def quality_monitor(spark: SparkSession, source: Source) -> DataFrame:
    """Report rates of missing values, unmapped values and test events per table and batch."""
    warehouse = Warehouse.read(spark, source)
    counts = quality.event_checks(
        warehouse.tables["stage_product_events"], warehouse.spellings
    )
    return quality.quality_monitor(warehouse.flagged_tables, counts)


def star_relationship_check(spark: SparkSession, source: Source) -> DataFrame:
    """Report null and orphaned foreign keys for each relationship in the star schema."""
    warehouse = Warehouse.read(spark, source)
    # Only keys are checked, so use the cheapest view that contains each table's keys.
    tables = {
        "dim_date": calendars.dim_date(spark),
        "dim_event_type": star.dim_event_type(spark, warehouse.spellings),
        "dim_geography": star.dim_geography(warehouse.clean_geography),
        "dim_account": warehouse.accounts,
        "dim_user": warehouse.users,
        "fact_deals": warehouse.dated_deals,
        "fact_product_events": warehouse.activity_through("country_code"),
        "fact_account_activation": warehouse.accounts,
    }
    return check_relationships(
        tables, star.STAR_KEYS, star.RELATIONSHIPS, weight="event_count"
    )
