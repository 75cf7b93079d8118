"""Add event name aliases to a stored warehouse and restate its history with them."""

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession

from funnelhouse.functions.logic import literal, is_in
from funnelhouse.operators.joins import join_rollups
from funnelhouse.operators.relational import derive
from funnelhouse.plans import analytics, transform
from funnelhouse.plans.analytics import ACTIVATION_FACT, EVENT_FACT, EVENT_QUARANTINE
from funnelhouse.plans.increment import RESTATEMENT_LAYER, last_built_batch
from funnelhouse.plans.inputs import current_inputs, open_aliases_table
from funnelhouse.plans.nightly import build_if_outdated
from funnelhouse.plans.steps import (
    TableBuilder,
    logged_layer,
    output_store,
    run_step,
    write_table,
)
from funnelhouse.session import checkpoint
from funnelhouse.sources.store import Store
from funnelhouse.sources.tables import InputFolder, Tables
from funnelhouse.warehouse import activation, events, star
from funnelhouse.warehouse.activation import ACCOUNT_KEY
from funnelhouse.warehouse.model import DEFAULT_AS_OF, Warehouse
from funnelhouse.warehouse.spellings import ALIAS_TABLE, alias_table, with_aliases
from funnelhouse.warehouse.vocabulary import TYPE_BY_SPELLING, Spellings

COMPARED_COLUMNS = (
    "first_core_event_at",
    "distinct_features_used",
    "is_activated_7d",
    "health_band",
    "activation_funnel_stage",
)


def _store_mapping(store: Store, spellings: Spellings) -> None:
    table = open_aliases_table(store)
    table.write_base(alias_table(store.spark, spellings), (table.version() or 0) + 1)


def _add_event_types(store: Store, spellings: Spellings) -> None:
    """Append only the missing event types, so manually edited rows are preserved."""
    name = "dim_event_type"
    expected = star.dim_event_type(store.spark, spellings)
    missing = checkpoint(
        expected.join(store.read(name), star.STAR_KEYS[name], "left_anti")
    )
    if not missing.isEmpty():
        store.append(name, missing)


def _checksum(fact: DataFrame) -> Row:
    row_hash = f"xxhash64({', '.join(events.FACT_EVENT_COLUMNS)})"
    return fact.selectExpr("count(*)", f"bit_xor({row_hash})").first()


def _restate_event_fact(
    clean: DataFrame, warehouse: Warehouse, store: Store, is_consistent: bool
) -> DataFrame:
    """Restate the event fact, in place if possible.

    Aliases never change an event's ID or month, so a consistent fact can keep its partition layout
    and ID table. It is reclassified in place if the result has the same checksum as a rebuild from
    the clean events. Otherwise, such as after an interrupted run, it is rebuilt from them.
    """
    expected = analytics.event_fact(clean)
    if is_consistent:
        restated = events.reclassify_facts(
            analytics.read_event_fact(store), warehouse.spellings
        )
        if _checksum(restated) == _checksum(expected):
            timestamped = derive(restated, loaded_at=literal(warehouse.as_of))
            store.rewrite(EVENT_FACT, timestamped, analytics.PARTITIONS[EVENT_FACT])
            return analytics.read_event_fact(store)
    return analytics.publish_star_table(store, EVENT_FACT, expected, warehouse.as_of)


def _restate(warehouse: Warehouse, store: Store, is_consistent: bool) -> Tables:
    """Reprocess the event history from the stage tables, which an interrupted run can't corrupt.

    IDs are unchanged.
    """
    tables = {
        name: store.read(name) for name in ("dim_account", "dim_user", "fact_deals")
    }

    def replace_table(name: str, builder: TableBuilder) -> None:
        tables[name] = run_step(
            name,
            lambda: analytics.publish_star_table(
                store, name, builder(), warehouse.as_of
            ),
        )

    run_step("dim_event_type", lambda: _add_event_types(store, warehouse.spellings))
    clean = run_step(
        transform.CLEAN_EVENTS, lambda: transform.write_clean_events(warehouse, store)
    )
    tables[EVENT_FACT] = run_step(
        EVENT_FACT, lambda: _restate_event_fact(clean, warehouse, store, is_consistent)
    )
    replace_table(EVENT_QUARANTINE, lambda: analytics.event_rejects(clean))
    replace_table(
        ACTIVATION_FACT, lambda: analytics.activation_fact(tables, warehouse.as_of)
    )
    return tables


def _restatement_impact(
    tables: Tables, old_mapping: Spellings, added_aliases: list[str], as_of: datetime
) -> DataFrame:
    """Compare each account's activation metrics before and after the restatement.

    The old values are recomputed from the restated fact, so no saved state is needed.
    """
    fact = events.stored_activity(tables[EVENT_FACT])
    old_fact = events.reclassify_facts(fact, old_mapping)
    before = activation.account_health(
        tables["dim_account"], old_fact, tables["fact_deals"], as_of
    )
    restated = fact.filter(is_in("event_name_raw", added_aliases))

    def add_prefix(health: DataFrame, prefix: str) -> DataFrame:
        return health.selectExpr(
            *ACCOUNT_KEY, *(f"{c} AS {prefix}_{c}" for c in COMPARED_COLUMNS)
        )

    rollups = [
        add_prefix(before, "old"),
        activation.aggregate_by_account(restated, restated="count(*)"),
    ]
    return join_rollups(
        add_prefix(tables[ACTIVATION_FACT], "new"), rollups, ACCOUNT_KEY
    ).selectExpr(
        *ACCOUNT_KEY,
        "coalesce(restated, 0) AS restated_events",
        *(f"{prefix}_{name}" for name in COMPARED_COLUMNS for prefix in ("old", "new")),
    )


def extend_event_mapping(
    spark: SparkSession,
    folder: str,
    aliases: DataFrame,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Add event aliases and types, restate all events, and return the impact on each account.

    The `aliases` are persisted, so later runs and reports on this warehouse use them. If `output`
    has no warehouse yet, it is built first. The `old_` columns are the activation fact's values
    without these aliases, so the job is idempotent: a rerun gives the same tables and result.
    """
    inputs = InputFolder(spark, folder)
    store = output_store(spark, output, RESTATEMENT_LAYER)

    def check_aliases() -> Spellings:
        return with_aliases(Warehouse(current_inputs(inputs, store)).spellings, aliases)

    def check_history() -> bool:
        return last_built_batch(current_inputs(inputs, store), store) is not None

    new_mapping = run_step("check_aliases", check_aliases)
    added_aliases = sorted(
        {row.alias for row in aliases.collect()} - TYPE_BY_SPELLING.keys()
    )
    old_mapping = {
        alias: event_type
        for alias, event_type in new_mapping.items()
        if alias not in added_aliases
    }
    build_if_outdated(inputs, store, as_of)
    is_consistent = run_step("check_history", check_history)
    with logged_layer(store, RESTATEMENT_LAYER, as_of):
        run_step(ALIAS_TABLE, lambda: _store_mapping(store, new_mapping))
        tables = _restate(
            Warehouse(current_inputs(inputs, store), as_of), store, is_consistent
        )
    return write_table(
        store,
        "restated_accounts",
        lambda: _restatement_impact(tables, old_mapping, added_aliases, as_of),
    )
