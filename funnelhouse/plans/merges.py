"""Jobs that merge changes into a stored table instead of rebuilding it."""

import logging

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.operators.changes import changed_rows
from funnelhouse.plans.inputs import current_inputs, open_rates_table
from funnelhouse.plans.steps import output_store, run_step, write_tables
from funnelhouse.sources.keyed_table import KeyedTable
from funnelhouse.sources.schemas import FEEDS
from funnelhouse.sources.store import Store
from funnelhouse.sources.tables import InputFolder
from funnelhouse.warehouse import cleaning, rates
from funnelhouse.warehouse.model import Warehouse

logger = logging.getLogger(__name__)

DEAL_CHANGES = "deal_changes"
REPRICED_COLUMNS = (
    *FEEDS["deals"],
    "rate_from",
    "rate_to_eur",
    "amount_eur",
    "is_currency_unmapped",
)

# Columns shown with old and new values in the change report, as {report name: source column}.
REPORTED_COLUMNS = {
    "status": "status",
    "stage_id": "current_stage_id",
    "closed_at": "closed_at",
    "amount": "amount",
}


def open_deals_table(store: Store) -> KeyedTable:
    """Open the deals table maintained by `merge_deal_snapshot`, versioned by batch id."""
    return KeyedTable(store, "deals", ["deal_id"], FEEDS["deals"])


def _deal_snapshot(staged: DataFrame, batch_id: int) -> DataFrame:
    snapshot = cleaning.deduplicate_latest(
        staged.filter(f"batch_id = {batch_id:d}"), "deal_id"
    )
    return cleaning.normalise_deal_text(snapshot).selectExpr(*FEEDS["deals"])


def _last_two_batches(staged: DataFrame) -> tuple[int, int]:
    """Return the (previous, latest) batch ids, substituting an unused id for a missing batch."""
    batches = staged.select("batch_id").distinct().orderBy("batch_id", ascending=False)
    batch_ids = [row.batch_id for row in batches.take(2)]
    latest = batch_ids[0] if batch_ids else 1
    return (batch_ids[1] if len(batch_ids) > 1 else latest - 1), latest


def merge_deal_snapshot(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the latest snapshot into the stored deals, writing and returning only the changes.

    A missing table is initialised from the previous snapshot. The job is idempotent: a rerun finds
    the same changes and writes them under the same version, leaving the table and report unchanged.
    """
    store = output_store(spark, output, "deal-merge")
    staged = current_inputs(InputFolder(spark, folder), store)["stage_deals"]
    deals = open_deals_table(store)
    previous, latest = run_step("find_batches", lambda: _last_two_batches(staged))

    def initialise_table() -> None:
        if deals.version() is None:
            deals.write_base(_deal_snapshot(staged, previous), previous)

    def find_changes() -> DataFrame:
        deals.require_not_ahead_of(latest)
        diff = changed_rows(
            deals.read(before=latest), _deal_snapshot(staged, latest), deals.keys
        )
        return store.replace_part(DEAL_CHANGES, "batch_id", latest, diff)

    run_step("store_old_state", initialise_table)
    changes = run_step("find_changes", find_changes)
    upserts = changes.filter("new IS NOT NULL").selectExpr("deal_id", "new.*")
    run_step(
        "apply_changes",
        lambda: deals.merge(upserts, latest, changes.filter("new IS NULL")),
    )
    report_exprs = (
        f"{side}.{source} AS {side}_{name}"
        for name, source in REPORTED_COLUMNS.items()
        for side in ("old", "new")
    )
    return changes.selectExpr("deal_id", "change_type", *report_exprs)


def roll_currency_rates(
    spark: SparkSession, folder: str, updates: DataFrame, output: str | None = None
) -> DataFrame:
    """Upsert new exchange rates into the stored history and reprice all deals with the result.

    `updates` has currency_code, rate_to_eur and effective_from. The history starts as a copy of
    the input table, which it then overrides for all jobs with the same output. Returns the rate
    history with the count and total value of the deals priced at each rate.
    """
    store = output_store(spark, output, "rates")
    warehouse = Warehouse(current_inputs(InputFolder(spark, folder), store))
    history = open_rates_table(store)

    def upsert() -> None:
        if history.version() is None:
            history.write_base(warehouse.tables["currency_rates"], 0)
        current = history.read()
        changes = changed_rows(
            current, rates.upsert_rates(current, updates), history.keys
        )
        history.merge(changes.selectExpr(*history.keys, "new.*"), history.version() + 1)

    run_step("check_updates", lambda: rates.validate_updates(updates))
    run_step("upsert_rates", upsert)
    merged = history.read()
    written = write_tables(
        store,
        rate_conflicts=lambda: rates.conflicting_rates(merged),
        repriced_deals=lambda: rates.convert_deals_to_eur(
            warehouse.deals, merged
        ).selectExpr(*REPRICED_COLUMNS),
    )
    if not written["rate_conflicts"].isEmpty():
        logger.warning(
            "several current rates remain: see %s", store.path("rate_conflicts")
        )
    return rates.rate_usage(merged, written["repriced_deals"])
