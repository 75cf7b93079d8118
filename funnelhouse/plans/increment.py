"""Update an existing warehouse incrementally, without rewriting its event history.

Events are append-only, and deduplication keeps the earliest batch for each id. A new batch
therefore can't change a stored event row, and its rows can simply be appended. The other tables
come from full reloads and are rebuilt as usual.
"""

from pyspark.sql import DataFrame, Row

from funnelhouse.functions.logic import literal
from funnelhouse.operators.joins import lookup
from funnelhouse.operators.relational import derive
from funnelhouse.plans import analytics, transform
from funnelhouse.plans.analytics import (
    EVENT_FACT,
    EVENT_IDS,
    EVENT_QUARANTINE,
    read_event_fact,
)
from funnelhouse.plans.load_log import LoadLog
from funnelhouse.plans.steps import SUCCESS, latest_run, run_step, run_steps
from funnelhouse.plans.transform import CLEAN_EVENTS
from funnelhouse.session import checkpoint
from funnelhouse.sources.seen_ids import SeenIds, has_seen_ids, seen_ids
from funnelhouse.sources.store import Store
from funnelhouse.sources.tables import Tables
from funnelhouse.warehouse import events
from funnelhouse.warehouse.events import FACT_STATUS, KEPT, REPEATED
from funnelhouse.warehouse.model import Warehouse

# Run log layers for appending events, rebuilding the other tables, and restating event names.
LAYER = "increment"
SNAPSHOT_LAYER = "snapshots"
RESTATEMENT_LAYER = "restatement"
EVENT_TABLES = (CLEAN_EVENTS, EVENT_FACT, EVENT_QUARANTINE)


def latest_build(store: Store, *layers: str) -> Row | None:
    """Return the latest run across `layers` and the increment and restatement layers."""
    return latest_run(store, *layers, LAYER, RESTATEMENT_LAYER)


def last_built_batch(stage: Tables, store: Store) -> int | None:
    """Return the last batch id in the stored event tables, or None if they need a rebuild.

    A rebuild is needed if a build didn't finish, a batch they contain was reloaded, or their row
    counts don't reconcile with the staged events.
    """
    builds = [
        latest_build(store, layer) for layer in (transform.LAYER, analytics.LAYER)
    ]
    builds_succeeded = all(build and build.status == SUCCESS for build in builds)
    tables_complete = all(map(store.is_complete, EVENT_TABLES)) and has_seen_ids(
        store, EVENT_IDS
    )
    if not (builds_succeeded and tables_complete):
        return None
    clean = transform.read_clean_events(store)
    last_batch, clean_count = clean.selectExpr(
        "max(batch_id)", f"count({FACT_STATUS})"
    ).first()
    is_built = f"batch_id <= {literal(last_batch)}"

    load_log = LoadLog(store).current()
    loaded_after_build = (
        f"load_started_at > {literal(min(build.started_at for build in builds))}"
    )
    if (
        load_log is not None
        and not load_log.filter(f"{is_built} AND {loaded_after_build}").isEmpty()
    ):
        return None

    staged_count = (
        events.filter_non_test_events(stage["stage_product_events"])
        .filter(is_built)
        .count()
    )
    reject_count = store.read(EVENT_QUARANTINE).count()
    return (
        last_batch
        if staged_count == clean_count == read_event_fact(store).count() + reject_count
        else None
    )


def _flag_existing_events(new_events: DataFrame, ids: SeenIds) -> DataFrame:
    """Mark new clean events as duplicates if their id already exists in the fact table."""
    new_events = checkpoint(new_events)
    new_ids = new_events.filter(f"{FACT_STATUS} = '{KEPT}'").selectExpr(
        "event_id AS event_key"
    )
    existing_ids = ids.stored_batches(new_ids).selectExpr(
        "event_key AS event_id", "true AS is_held"
    )
    flagged = lookup(new_events, existing_ids, ["event_id"])
    status = f"IF(is_held AND {FACT_STATUS} = '{KEPT}', '{REPEATED}', {FACT_STATUS})"
    # Materialise the lookup before the new ids are appended, as that would change its result.
    return checkpoint(
        derive(flagged, **{FACT_STATUS: status}).selectExpr(*new_events.columns)
    )


def append_events(warehouse: Warehouse, store: Store, after_batch: int) -> None:
    """Append events staged after `after_batch` to the clean, fact and quarantine tables.

    Only the bucketed ids are read from the history, and no historical data is shuffled.
    """
    staged = warehouse.tables["stage_product_events"].filter(
        f"batch_id > {after_batch:d}"
    )
    new_events = events.events_with_fact_status(staged, warehouse.spellings)
    with seen_ids(store, EVENT_IDS) as ids:
        clean = run_step(
            "find_new_events", lambda: _flag_existing_events(new_events, ids)
        )
        facts = derive(analytics.event_fact(clean), loaded_at=literal(warehouse.as_of))
        rejects = analytics.event_rejects(clean)
        append_steps = {
            CLEAN_EVENTS: lambda: store.append(
                CLEAN_EVENTS, clean, [FACT_STATUS], gather=False
            ),
            EVENT_FACT: lambda: store.append(
                EVENT_FACT, facts, analytics.PARTITIONS[EVENT_FACT]
            ),
            EVENT_QUARANTINE: lambda: store.append(EVENT_QUARANTINE, rejects),
            EVENT_IDS: lambda: ids.add(analytics.event_ids(facts)),
        }
        run_steps(store.spark, append_steps)
