"""Copies of both fact tables without orphaned keys, for tools that need referential integrity."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.functions.logic import flag, literal
from funnelhouse.operators.joins import remap_unmapped
from funnelhouse.operators.layout import repartition_by_keys
from funnelhouse.operators.relational import derive, reusable, stack, summarise
from funnelhouse.operators.reshape import melt
from funnelhouse.plans.analytics import EVENT_FACT, PARTITIONS
from funnelhouse.plans.nightly import published_tables
from funnelhouse.plans.steps import BrokenKey, output_store, run_steps
from funnelhouse.sources.store import Store
from funnelhouse.warehouse import events, star
from funnelhouse.warehouse.model import DEFAULT_AS_OF, Warehouse
from funnelhouse.warehouse.vocabulary import UNMAPPED

SUFFIX = "_remapped"


class ParentDimension(NamedTuple):
    """A dimension table and its catch-all value for unmatched foreign keys."""

    rows: DataFrame
    catch_all: str


def with_catch_alls(
    fact: DataFrame, parents: dict[str, ParentDimension], row_id: str | None = None
) -> DataFrame:
    """Remap unmatched foreign keys to their catch-all, keeping the originals in original_<key>."""
    originals = {f"original_{key}": key for key in parents}
    remapped = derive(
        fact,
        **{name: key for name, key in originals.items() if name not in fact.columns},
    )
    for key, parent in parents.items():
        remapped = remap_unmapped(remapped, parent.rows, key, parent.catch_all, row_id)
    return remapped


def _write_value_counts(
    store: Store, table: str, fact: DataFrame, parents: dict[str, ParentDimension]
) -> DataFrame:
    """Write the foreign key value counts for a remapped fact table.

    Referential integrity is checked on these counts rather than on the fact rows.
    """
    pairs = {
        key: f"struct(original_{key} AS original, {key} AS stored)" for key in parents
    }
    amount = (
        "amount_eur" if "amount_eur" in fact.columns else "CAST(NULL AS DECIMAL(18, 2))"
    )
    counts = summarise(
        melt(fact, "column_name", "value", pairs),
        ["column_name", "value"],
        row_count="count(*)",
        total_eur=f"CAST(sum({amount}) AS DECIMAL(28, 2))",
    )
    report = counts.selectExpr(
        f"{literal(table)} AS table_name",
        "column_name",
        "value.original AS original_value",
        "value.stored AS stored_value",
        f"{flag('value.original <> value.stored')} AS is_remapped",
        "row_count",
        "total_eur",
    )
    written = store.replace(f"{table}{SUFFIX}_values", report)
    for key, parent in parents.items():
        key_values = written.filter(f"column_name = '{key}'").selectExpr(
            f"stored_value AS {key}"
        )
        keys_to_check = key_values.filter(f"NOT {key} <=> {literal(parent.catch_all)}")
        if orphan := keys_to_check.join(parent.rows, key, "left_anti").first():
            raise BrokenKey(f"no dimension row has the {key} {orphan[key]}")
    return written


def remap_unknown_keys(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Copy both fact tables with unknown keys remapped to catch-alls, and return the value counts.

    Applies to country codes, event names and deal account ids. The original tables are unchanged.
    """
    store = output_store(spark, output, "remap")
    warehouse = Warehouse(published_tables(spark, folder, store.root), as_of)
    countries = ParentDimension(
        star.dim_geography(warehouse.clean_geography), events.UNKNOWN_COUNTRY
    )

    def prepare_deals() -> tuple[DataFrame, dict[str, ParentDimension]]:
        accounts = ParentDimension(
            reusable(warehouse.accounts.select("account_id")), star.UNKNOWN_ACCOUNT
        )
        return reusable(warehouse.fact_deals), {
            "account_id": accounts,
            "country_code": countries,
        }

    def prepare_events() -> tuple[DataFrame, dict[str, ParentDimension]]:
        event_types = ParentDimension(
            star.dim_event_type(spark, warehouse.spellings), UNMAPPED.name
        )
        parents = {"event_name_canonical": event_types, "country_code": countries}
        return warehouse.fact_product_events, parents

    def publish(
        table: str, builder: Callable[[], tuple[DataFrame, dict[str, ParentDimension]]]
    ) -> DataFrame:
        fact, parents = builder()
        if "loaded_at" not in fact.columns:
            fact = derive(fact, loaded_at=literal(as_of))
        remapped = with_catch_alls(fact, parents, star.STAR_KEYS[table])
        if partition_columns := PARTITIONS.get(table, ()):
            remapped = repartition_by_keys(
                remapped, partition_columns, sized_by=warehouse.events
            )
        written = store.replace(
            table + SUFFIX, remapped, partition_columns, gather=False
        )
        return _write_value_counts(store, table, written, parents)

    builders = {"fact_deals": prepare_deals, EVENT_FACT: prepare_events}
    steps = {
        table + SUFFIX: partial(publish, table, builder)
        for table, builder in builders.items()
    }
    return stack(run_steps(spark, steps).values())
