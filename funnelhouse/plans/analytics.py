"""Rebuild the stored star schema from the clean layer."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.logic import literal
from funnelhouse.operators.relational import derive
from funnelhouse.plans import load, transform
from funnelhouse.plans.inputs import current_inputs
from funnelhouse.plans.steps import (
    SUCCESS,
    TableBuilder,
    latest_run,
    layer_report,
    logged_layer,
    output_store,
    write_and_validate,
    run_step,
    run_steps,
    validate_key,
)
from funnelhouse.plans.transform import CLEAN_EVENTS, CLEAN_TABLES
from funnelhouse.sources.seen_ids import seen_ids
from funnelhouse.sources.store import Store
from funnelhouse.sources.tables import InputFolder, Tables
from funnelhouse.warehouse import activation, calendars, events, star
from funnelhouse.warehouse.events import FACT_STATUS, KEPT
from funnelhouse.warehouse.model import DEFAULT_AS_OF, Warehouse

LAYER = "analytics"
EVENT_FACT = "fact_product_events"
EVENT_QUARANTINE = "quarantine_fact_product_events"
EVENT_IDS = "event_ids"
ACTIVATION_FACT = "fact_account_activation"

# Seed tables hold no ingested data, so they are written once and may then be extended manually.
SEEDED_TABLES = ("dim_date", "dim_event_type")
PARTITIONS = {EVENT_FACT: ("event_year_month",)}
EURO_COLUMNS = {"fact_deals": "amount_eur", ACTIVATION_FACT: "total_pipeline_eur"}


def publish_star_table(
    store: Store, name: str, rows: DataFrame, as_of: datetime
) -> DataFrame:
    """Overwrite a star schema or quarantine table. Fact tables get `loaded_at` set to `as_of`."""
    if name not in star.STAR_KEYS:
        return store.replace(name, rows)
    if name in SEEDED_TABLES and store.is_complete(name):
        return validate_key(store.read(name), star.STAR_KEYS[name])
    if name.startswith("fact_"):
        rows = derive(rows, loaded_at=literal(as_of))
    if name != EVENT_FACT:
        return write_and_validate(store, name, rows, star.STAR_KEYS[name])
    fact = store.replace(name, rows, PARTITIONS[name])
    # One shuffle serves both to validate the key and to store the IDs for later nightly loads.
    with seen_ids(store, EVENT_IDS) as ids:
        ids.add(event_ids(fact), replace=True)
        validate_key(store.spark.table(ids.table), "event_key")
    return fact


def event_ids(fact: DataFrame) -> DataFrame:
    """Return the fact's rows for the ID table. Batches are built in order, so need no batch ID."""
    return fact.selectExpr("event_id AS event_key", "bigint(NULL) AS batch_id")


def read_event_fact(store: Store) -> DataFrame:
    """Read the event fact with an explicit schema, as an empty table has no files to infer from."""
    empty_df = transform.empty_clean_events(store.spark)
    return store.read(EVENT_FACT, events.to_fact_rows(empty_df, "loaded_at").schema)


def event_fact(clean_events: DataFrame) -> DataFrame:
    """Build fact rows from the clean events whose fact status is `KEPT`."""
    return events.to_fact_rows(clean_events.filter(f"{FACT_STATUS} = '{KEPT}'"))


def event_rejects(clean_events: DataFrame) -> DataFrame:
    """Return the clean events excluded from the fact table, with the rejection reason."""
    return clean_events.filter(f"{FACT_STATUS} <> '{KEPT}'").withColumnRenamed(
        FACT_STATUS, "reason"
    )


def _deal_rejects(clean: Tables) -> DataFrame:
    return derive(
        clean["clean_deals"].filter("created_at IS NULL"), reason="'missing_date'"
    )


def activation_fact(tables: Tables, as_of: datetime) -> DataFrame:
    """Build the activation fact from the other star schema tables."""
    sources = ("dim_account", "dim_user", "fact_deals", EVENT_FACT)
    return activation.fact_account_activation(
        *(tables[name] for name in sources), as_of
    )


def build_star(
    clean: Tables, warehouse: Warehouse, store: Store
) -> dict[str, DataFrame]:
    """Rebuild the dimensions, then the fact and quarantine tables, then the activation fact.

    If `clean` has no events table, the stored event fact is reused.
    """
    tables, geography, as_of = {}, clean["clean_geography"], warehouse.as_of
    dimensions = {
        "dim_date": lambda: calendars.dim_date(store.spark),
        "dim_event_type": lambda: star.dim_event_type(store.spark, warehouse.spellings),
        "dim_geography": lambda: star.dim_geography(geography),
        "dim_account": lambda: star.dim_account(
            clean["clean_accounts"], geography, as_of
        ),
        "dim_user": lambda: star.dim_user(
            clean["clean_users"], dimensions["dim_account"]()
        ),
    }
    facts = {
        "fact_deals": lambda: star.fact_deals(clean["clean_deals"]),
        "quarantine_fact_deals": lambda: _deal_rejects(clean),
    }
    if CLEAN_EVENTS in clean:
        facts[EVENT_FACT] = lambda: event_fact(clean[CLEAN_EVENTS])
        facts[EVENT_QUARANTINE] = lambda: event_rejects(clean[CLEAN_EVENTS])
    else:
        tables[EVENT_FACT] = read_event_fact(store)
    derived_facts = {ACTIVATION_FACT: lambda: activation_fact(tables, as_of)}

    def build(name: str, builder: TableBuilder) -> DataFrame:
        return publish_star_table(store, name, builder(), as_of)

    for builders in (dimensions, facts, derived_facts):
        tables |= run_steps(
            store.spark, {n: partial(build, n, b) for n, b in builders.items()}
        )
    return {name: tables[name] for name in star.STAR_KEYS}


def _clean_layer(warehouse: Warehouse, store: Store) -> dict[str, DataFrame]:
    """Read the stored clean layer if built for this `as_of` since the last load, else use views."""
    last_run = latest_run(store, load.LAYER, transform.LAYER)
    expected = (transform.LAYER, SUCCESS, warehouse.as_of)
    is_fresh = (
        last_run and (last_run.layer, last_run.status, last_run.as_of) == expected
    )
    if is_fresh and store.is_complete(CLEAN_EVENTS):
        snapshots = {
            name: store.read(name) for name in CLEAN_TABLES if name != CLEAN_EVENTS
        }
        return snapshots | {CLEAN_EVENTS: transform.read_clean_events(store)}
    work_store = Store(store.spark, store.path("work"))
    return {
        "clean_geography": warehouse.clean_geography,
        "clean_accounts": warehouse.clean_accounts,
        "clean_users": warehouse.clean_users,
        "clean_deals": warehouse.clean_deals,
        CLEAN_EVENTS: transform.write_clean_events(warehouse, work_store),
    }


def _total_eur(name: str) -> dict[str, str]:
    total = f"sum({EURO_COLUMNS[name]})" if name in EURO_COLUMNS else "NULL"
    return {"total_eur": f"CAST({total} AS DECIMAL(28, 2))"}


def refresh_analytics_layer(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the five dimensions and three facts; report row and account counts and EUR totals."""
    inputs = InputFolder(spark, folder)
    store = output_store(spark, output, LAYER)
    with logged_layer(store, LAYER, as_of):
        warehouse = Warehouse(
            run_step("open_inputs", lambda: current_inputs(inputs, store)), as_of
        )
        clean = run_step("read_clean_layer", lambda: _clean_layer(warehouse, store))
        tables = build_star(clean, warehouse, store)
    return layer_report(tables, _total_eur)
