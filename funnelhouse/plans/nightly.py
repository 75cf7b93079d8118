"""The end-to-end nightly pipeline: load, clean and build the star schema."""

from collections import ChainMap
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.operators.joins import join_rollups, full_outer_join
from funnelhouse.plans import analytics, increment, load, transform
from funnelhouse.plans.analytics import ACTIVATION_FACT
from funnelhouse.plans.inputs import current_inputs
from funnelhouse.plans.steps import (
    SUCCESS,
    latest_run,
    logged_layer,
    output_store,
    run_step,
)
from funnelhouse.sources.store import Store
from funnelhouse.sources.tables import InputFolder, Tables
from funnelhouse.warehouse.activation import ACCOUNT_KEY, aggregate_by_account
from funnelhouse.warehouse.events import FACT_STATUS
from funnelhouse.warehouse.model import Warehouse

# How long before a run's `as_of` time its files are loaded.
LOAD_LEAD_TIME = timedelta(hours=1)
DEFAULT_RUN_TIME = load.DEFAULT_LOADED_AT + LOAD_LEAD_TIME

PRE_RUN_ACCOUNTS_TABLE = "accounts_before_night"

HEALTH_COLUMNS = (
    "account_id",
    "account_status",
    "total_event_count",
    "active_users_30d",
    "total_deals",
    "total_pipeline_eur",
    "total_users_provisioned",
    "is_activated_7d",
    "engagement_score_raw",
    "health_band",
    "activity_risk_band",
)


def nightly_warehouse_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    delivery: str | None = None,
    incremental: bool = True,
) -> DataFrame:
    """Load the delivered files, update the clean layer and star schema, and return account health.

    Each layer is recorded in the run log, and a failed step stops all later ones. The job is
    idempotent: a rerun skips the already loaded delivery and produces the same tables.

    New events are appended to the stored event tables, which gives the same rows as a full rebuild.
    The tables are rebuilt if they are missing or may be inconsistent, or if `incremental` is False.
    """
    inputs = InputFolder(spark, folder)
    store = output_store(spark, output, "nightly")
    with logged_layer(store, load.LAYER, as_of):
        transform.check_inputs(inputs)
        lines = load.read_delivery_lines(inputs, store, delivery)
        load.load_delivery(lines, inputs, store, as_of - LOAD_LEAD_TIME)
        stage = run_step("open_inputs", lambda: current_inputs(inputs, store))

    warehouse = Warehouse(stage, as_of)
    last_batch = None
    if incremental:
        last_batch = run_step(
            "check_history", lambda: increment.last_built_batch(stage, store)
        )
    if last_batch is None:
        star = _rebuild(warehouse, store)
    else:
        with logged_layer(store, increment.LAYER, as_of):
            increment.append_events(warehouse, store, last_batch)
        with logged_layer(store, increment.SNAPSHOT_LAYER, as_of):
            clean = transform.build_clean_layer(warehouse, store, with_events=False)
            star = analytics.build_star(clean, warehouse, store)
    return star[ACTIVATION_FACT].selectExpr(*HEALTH_COLUMNS)


def _rebuild(warehouse: Warehouse, store: Store) -> dict[str, DataFrame]:
    with logged_layer(store, transform.LAYER, warehouse.as_of):
        clean = transform.build_clean_layer(warehouse, store)
    with logged_layer(store, analytics.LAYER, warehouse.as_of):
        return analytics.build_star(clean, warehouse, store)


def build_if_outdated(inputs: InputFolder, store: Store, as_of: datetime) -> None:
    """Build the clean layer and star schema, unless they were completed after the last load."""
    final_layers = (analytics.LAYER, increment.SNAPSHOT_LAYER)
    latest = latest_run(
        store, load.LAYER, transform.LAYER, increment.LAYER, *final_layers
    )
    if not (latest and latest.layer in final_layers and latest.status == SUCCESS):
        transform.check_inputs(inputs)
        stage = run_step("open_inputs", lambda: current_inputs(inputs, store))
        _rebuild(Warehouse(stage, as_of), store)


def _account_states(store: Store) -> DataFrame:
    """Return each account's stored event counts and health band.

    Events are counted from the event fact table, since they can arrive before the account record.
    """
    event_counts = aggregate_by_account(
        analytics.read_event_fact(store), held_events="count(*)"
    )
    health = store.read(ACTIVATION_FACT).selectExpr(
        *ACCOUNT_KEY,
        "total_event_count AS previous_event_count",
        "health_band AS previous_health_band",
    )
    return full_outer_join([event_counts, health], *ACCOUNT_KEY)


def incremental_warehouse_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    delivery: str | None = None,
) -> DataFrame:
    """Run the nightly pipeline on the stored warehouse and return the changes per account.

    If `output` has no warehouse yet, one is first built as of the previous day. The pre-run account
    snapshot is written only once, so a rerun or restart reports the same changes.
    """
    inputs = InputFolder(spark, folder)
    store = output_store(spark, output, "increment")
    snapshot_name = f"{PRE_RUN_ACCOUNTS_TABLE}/night={as_of:%Y%m%d%H%M%S}"
    if not store.is_complete(snapshot_name):
        build_if_outdated(inputs, store, as_of - timedelta(days=1))
        run_step(
            PRE_RUN_ACCOUNTS_TABLE,
            lambda: store.replace(snapshot_name, _account_states(store)),
        )
    nightly_warehouse_run(spark, folder, store.root, as_of, delivery)
    return join_rollups(
        store.read(ACTIVATION_FACT), [store.read(snapshot_name)], ACCOUNT_KEY
    ).selectExpr(
        "account_id",
        "account_status",
        "coalesce(total_event_count, 0) - coalesce(held_events, 0) AS new_events",
        "previous_event_count",
        "total_event_count",
        "first_core_event_at",
        "last_core_event_at",
        "distinct_features_used",
        "active_users_30d",
        "total_deals",
        "total_pipeline_eur",
        "total_users_provisioned",
        "is_activated_7d",
        "engagement_score_raw",
        "previous_health_band",
        "health_band",
        "activity_risk_band",
    )


def published_tables(spark: SparkSession, folder: str, output: str) -> Tables:
    """Return the source tables for reports: the input folder plus everything jobs have added.

    This includes new batches, rates and aliases, and the two event tables if they were built since
    the last load. Neither event table depends on the `as_of` time.
    """
    store = Store(spark, output)
    tables = current_inputs(InputFolder(spark, folder), store)

    def is_current(layer: str) -> bool:
        latest = increment.latest_build(store, load.LAYER, layer)
        return (
            latest is not None
            and latest.layer != load.LAYER
            and latest.status == SUCCESS
        )

    event_tables = {}
    if is_current(transform.LAYER):
        event_tables[transform.CLEAN_EVENTS] = transform.read_clean_events(store).drop(
            FACT_STATUS
        )
    if is_current(analytics.LAYER):
        event_tables[analytics.EVENT_FACT] = analytics.read_event_fact(store)
    return ChainMap(event_tables, tables)
