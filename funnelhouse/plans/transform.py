"""Rebuild the stored clean layer from the stage tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.operators.relational import literal_table
from funnelhouse.plans.inputs import current_inputs
from funnelhouse.plans.steps import (
    layer_report,
    logged_layer,
    output_store,
    write_and_validate,
    run_step,
    run_steps,
)
from funnelhouse.sources.schemas import STAGE_PREFIX, STAGE_TABLES
from funnelhouse.sources.store import Store, unsorted_writes
from funnelhouse.sources.tables import InputFolder
from funnelhouse.warehouse import cleaning, events
from funnelhouse.warehouse.model import DEFAULT_AS_OF, Warehouse

LAYER = "transform"
CLEAN_EVENTS = "clean_product_events"

# The clean tables in build order, each with its unique key and its flag for unmapped values.
CLEAN_TABLES = {
    "clean_geography": ("country_code", None),
    "clean_accounts": ("account_id", "is_country_unmapped"),
    "clean_users": ("user_id", "is_account_unmapped"),
    "clean_deals": ("deal_id", "is_account_unmapped"),
    CLEAN_EVENTS: (None, "is_event_unmapped"),
}
SNAPSHOT_KEYS = {"accounts": "account_id", "users": "user_id", "deals": "deal_id"}


def check_inputs(inputs: InputFolder) -> None:
    """Validate the input schemas, so a mismatch fails the job before anything is written."""
    names = (*STAGE_TABLES, "currency_rates")
    run_steps(
        inputs.spark,
        {f"check_{name}": partial(inputs.check_schema, name) for name in names},
    )


def write_clean_events(warehouse: Warehouse, store: Store) -> DataFrame:
    """Overwrite the clean events, partitioned by the fact status the star schema filters on."""
    events_df = events.events_with_fact_status(
        warehouse.tables["stage_product_events"], warehouse.spellings
    )
    with unsorted_writes(store.spark):
        return store.replace(
            CLEAN_EVENTS, events_df, [events.FACT_STATUS], gather=False
        )


def read_clean_events(store: Store) -> DataFrame:
    """Read the clean events with an explicit schema; an empty table has no files to infer from."""
    schema = (
        empty_clean_events(store.spark)
        .selectExpr("*", f"'' AS {events.FACT_STATUS}")
        .schema
    )
    return store.read(CLEAN_EVENTS, schema)


def empty_clean_events(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the clean events schema."""
    empty_df = literal_table(spark, STAGE_TABLES["stage_product_events"], [])
    return events.clean_keyed_events(events.key_by_source_id(empty_df))


def build_clean_layer(
    warehouse: Warehouse, store: Store, with_events: bool = True
) -> dict[str, DataFrame]:
    """Overwrite the clean tables sequentially, ending with the large event history.

    The quarantine tables don't depend on them and are written in parallel.
    """
    stage_tables, clean_tables = warehouse.tables, {}
    builders = {
        "clean_geography": lambda: warehouse.clean_geography,
        "clean_accounts": lambda: cleaning.clean_accounts(
            warehouse.current_accounts, clean_tables["clean_geography"]
        ),
        "clean_users": lambda: cleaning.clean_users(
            warehouse.users, clean_tables["clean_accounts"]
        ),
        "clean_deals": lambda: cleaning.clean_deals(
            warehouse.deals,
            stage_tables["currency_rates"],
            clean_tables["clean_accounts"],
        ),
    }

    def build_table(name: str) -> DataFrame:
        if name == CLEAN_EVENTS:
            return write_clean_events(warehouse, store)
        return write_and_validate(store, name, builders[name](), CLEAN_TABLES[name][0])

    def build_in_order() -> None:
        for name in CLEAN_TABLES if with_events else builders:
            clean_tables[name] = run_step(name, partial(build_table, name))

    def write_rejects(feed: str) -> None:
        rejects = cleaning.snapshot_rejects(
            stage_tables[STAGE_PREFIX + feed], SNAPSHOT_KEYS[feed]
        )
        store.replace(f"quarantine_{feed}", rejects)

    quarantine_steps = {
        f"quarantine_{feed}": partial(write_rejects, feed) for feed in SNAPSHOT_KEYS
    }
    run_steps(store.spark, {"clean_tables": build_in_order, **quarantine_steps})
    return clean_tables


def _unmapped_rows(name: str) -> dict[str, str]:
    flag = CLEAN_TABLES[name][1]
    return {"unmapped_rows": f"count_if({flag} = 1)" if flag else "bigint(NULL)"}


def refresh_transform_layer(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the five clean tables and return their row, account and unmapped row counts.

    The elapsed time is recorded in the run log.
    """
    inputs = InputFolder(spark, folder)
    store = output_store(spark, output, LAYER)
    with logged_layer(store, LAYER, as_of):
        check_inputs(inputs)
        stage_tables = run_step("open_inputs", lambda: current_inputs(inputs, store))
        clean_tables = build_clean_layer(Warehouse(stage_tables, as_of), store)
    return layer_report(clean_tables, _unmapped_rows)
