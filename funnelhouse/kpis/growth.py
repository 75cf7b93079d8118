"""Monthly account growth and churn KPIs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from funnelhouse.functions.dates import month_label, month_start
from funnelhouse.functions.logic import flag, is_in, translate
from funnelhouse.functions.numbers import percent
from funnelhouse.operators.relational import derive, scalar, summarise
from funnelhouse.operators.reshape import (
    ALL,
    SLICE_COLUMNS,
    explode_slices,
    summarise_slices,
)
from funnelhouse.warehouse.cleaning import deduplicate_latest, normalise_account_text
from funnelhouse.warehouse.star import CHURNED_STATUSES, IS_ACTIVE_ACCOUNT


def _first_batch_per_month(stage_table: DataFrame) -> dict[int, date]:
    """Map the first batch ID of each calendar month to that month's start date."""
    batches = summarise(stage_table, ["batch_id"], month=month_start("min(loaded_at)"))
    first_batches = summarise(batches, ["month"], batch_id="min(batch_id)")
    return {row.batch_id: row.month for row in first_batches.collect()}


def get_month_start_accounts(stage_accounts: DataFrame) -> DataFrame:
    """Return one row per `month_label` and account active at month start, with `has_churned`.

    No churn date is recorded, so each month's first snapshot is compared with the next month's.
    Accounts missing from the next snapshot do not count as churned. Months with no snapshot in
    the following month are excluded.
    """
    # Inline the few batch IDs as literals so the scan can skip all other nightly reloads.
    month_by_batch = _first_batch_per_month(stage_accounts)
    monthly = derive(
        stage_accounts.filter(is_in("batch_id", month_by_batch)),
        month=f"date({translate('batch_id', month_by_batch)})",
    )
    snapshots = deduplicate_latest(monthly, "account_id", ["month"])
    # Each account has at most one row per month, which bounds the window partition size.
    churn_month = f"IF({is_in('account_status', CHURNED_STATUSES)}, month, NULL)"
    next_churn_month = (
        f"lead({churn_month}) OVER (PARTITION BY account_id ORDER BY month)"
    )
    flagged = derive(
        normalise_account_text(snapshots),
        month_label=month_label("month"),
        has_churned=flag(f"{next_churn_month} = add_months(month, 1)"),
    )
    has_next_snapshot = is_in("add_months(month, 1)", month_by_batch.values())
    return flagged.filter(f"{has_next_snapshot} AND {IS_ACTIVE_ACCOUNT}")


def monthly_churn(
    stage_accounts: DataFrame,
    by: Sequence[str] = (
        ALL,
        "segment",
        "country_code",
        "acquisition_channel",
        "industry",
        "employee_band",
    ),
) -> DataFrame:
    """Return the share of accounts active at each month's start that churned by the next."""
    return summarise(
        explode_slices(get_month_start_accounts(stage_accounts), by),
        ["month_label", *SLICE_COLUMNS],
        active_at_start="count(*)",
        churned_accounts="sum(has_churned)",
        churn_rate=percent("sum(has_churned)", "count(*)"),
    )


def new_account_growth(
    accounts: DataFrame,
    by: Sequence[str] = (
        ALL,
        "country_code",
        "segment",
        "acquisition_channel",
        "industry",
    ),
) -> DataFrame:
    """Return new accounts per month and month-over-month growth, zero-filling missing months."""
    signups = derive(accounts, month=month_start("account_created_at")).filter(
        "month IS NOT NULL"
    )
    counts = summarise_slices(signups, by, ["month"], n="count(*)")
    # Each slice's map has at most one entry per calendar month.
    series = summarise(
        counts, SLICE_COLUMNS, by_month="map_from_entries(collect_list((month, n)))"
    )
    with_range = series.withColumn(
        "span", scalar(signups, "struct(min(month) AS lo, max(month) AS hi)")
    )
    month_offsets = derive(
        with_range, step="explode(sequence(0, int(months_between(span.hi, span.lo))))"
    )
    month_spine = derive(month_offsets, month="add_months(span.lo, step)")

    def count_for_month(month: str) -> str:
        return f"coalesce(try_element_at(by_month, {month}), 0)"

    growth = month_spine.selectExpr(
        *SLICE_COLUMNS,
        f"{month_label('month')} AS cohort_month",
        f"{count_for_month('month')} AS new_accounts",
        f"IF(step > 0, {count_for_month('add_months(month, -1)')}, NULL) AS prior_accounts",
    )
    return derive(
        growth, growth_rate=percent("new_accounts - prior_accounts", "prior_accounts")
    )
