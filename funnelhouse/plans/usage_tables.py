"""Jobs that each overwrite one table derived from the event log."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.plans.nightly import published_tables
from funnelhouse.plans.steps import output_store, write_table
from funnelhouse.warehouse import activation, usage
from funnelhouse.warehouse.model import Warehouse


def _replace(
    spark: SparkSession,
    folder: str,
    output: str | None,
    name: str,
    report: Callable[[Warehouse], DataFrame],
) -> DataFrame:
    """Write a report built from the input folder plus all data loaded under `output`."""
    store = output_store(spark, output, name)
    return write_table(
        store,
        name,
        lambda: report(Warehouse(published_tables(spark, folder, store.root))),
    )


def daily_user_usage(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each user's daily counts of core-value and surface events."""

    def build_report(warehouse: Warehouse) -> DataFrame:
        return usage.daily_user_usage(warehouse.activity)

    return _replace(spark, folder, output, "daily_user_usage", build_report)


def weekly_account_usage(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each account's weekly usage, including the share of users with core-value events."""

    def build_report(warehouse: Warehouse) -> DataFrame:
        return usage.weekly_account_usage(warehouse.activity)

    return _replace(spark, folder, output, "weekly_account_usage", build_report)


def two_signal_activation(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    days: int = activation.SIGNUP_WINDOW_DAYS,
) -> DataFrame:
    """Write which accounts both worked on a deal and created one within `days` of signup."""

    def build_report(warehouse: Warehouse) -> DataFrame:
        return activation.two_signal_activation(
            warehouse.current_accounts, warehouse.activity, warehouse.deals, days
        )

    return _replace(spark, folder, output, "two_signal_activation", build_report)
