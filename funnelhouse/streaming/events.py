"""Build the clean event table and the event fact table from a stream of staged events."""

from math import inf

from pyspark.sql import DataFrame

from funnelhouse.functions.logic import literal
from funnelhouse.operators.joins import join_rollups, broadcast_if_small
from funnelhouse.operators.relational import derive, summarise
from funnelhouse.session import checkpoint
from funnelhouse.sources.keyed_table import KeyedTable
from funnelhouse.sources.schemas import FEEDS
from funnelhouse.sources.seen_ids import has_seen_ids, seen_ids
from funnelhouse.sources.store import Store
from funnelhouse.streaming.arrivals import run_available_now, merge_micro_batches
from funnelhouse.warehouse import events

CLEAN_TABLE = "live_clean_product_events"
FACT_TABLE = "live_fact_product_events"
ID_TABLE = "live_event_ids"

# Deduplication breaks ties on the raw row, so the fact table stores that too. These raw fields
# are stored only where cleaning changed them, and are otherwise read from the mapped fact column.
_RAW_TO_CLEAN_COLUMNS = {
    "event_id": "source_event_id",
    "event_name": "event_name_raw",
    "user_id": "user_id",
    "account_id": "account_id",
    "deal_id": "deal_id",
    "event_timestamp": "event_timestamp",
    "platform": "platform",
    "device_type": "device_type",
    "app_version": "app_version",
    "source_system": "source_system",
}
_RAW_EVENT_STRUCT = f"struct({', '.join(FEEDS['product_events'])})"


def _combine_raw_and_clean(sql_function: str) -> str:
    """Build the `as_sent` struct, applying `sql_function(raw, clean)` to each mapped field."""
    fields = {name: f"as_sent.{name}" for name in FEEDS["product_events"]}
    fields |= {
        name: f"{sql_function}({fields[name]}, {clean_col})"
        for name, clean_col in _RAW_TO_CLEAN_COLUMNS.items()
    }
    return (
        "struct(" + ", ".join(f"{sql} AS {name}" for name, sql in fields.items()) + ")"
    )


def _with_event_key(arrivals: DataFrame) -> DataFrame:
    """Add `event_key`: the source id, or a stateless surrogate key from file path and row index."""
    row_position = (
        "concat(left(sha2(_metadata.file_path, 256), 32), '-', _metadata.row_index + 1)"
    )
    surrogate_key = f"concat('{events.SURROGATE_PREFIX}', {row_position})"
    return derive(arrivals, event_key=f"coalesce({events.SOURCE_ID}, {surrogate_key})")


def ingest_events(arrivals: DataFrame, store: Store) -> DataFrame:
    """Clean incoming events and append them to the clean table, without a shuffle."""
    cleaned = events.clean_keyed_events(
        events.filter_non_test_events(_with_event_key(arrivals))
    )
    sink = cleaned.writeStream.format("parquet").option("path", store.path(CLEAN_TABLE))
    run_available_now(sink, store, CLEAN_TABLE)
    return store.read(CLEAN_TABLE, cleaned.schema)


def _fact_rows(keyed_events: DataFrame, *extra_cols: str) -> DataFrame:
    """Build fact rows, including the `batch_id` and raw staged row used to rank duplicates."""
    cleaned = events.clean_keyed_events(
        derive(keyed_events, as_sent=_RAW_EVENT_STRUCT), "as_sent", *extra_cols
    )
    with_raw_diff = derive(cleaned, as_sent=_combine_raw_and_clean("nullif"))
    return events.to_fact_rows(with_raw_diff, "batch_id", "as_sent", *extra_cols)


def _source_event_ids(facts: DataFrame) -> DataFrame:
    ids = facts.selectExpr("source_event_id AS event_key", "batch_id")
    return ids.filter("event_key IS NOT NULL")


def _filter_upsert_candidates(
    candidates: DataFrame, stored_facts: DataFrame
) -> DataFrame:
    """Return the keyed staged rows that are new or rank before the stored row, adding `is_new`.

    A `batch_id` lower than the id's `stored_batch` takes precedence. Raw rows are compared only to
    break ties within a batch, and file statistics prune the fact table scan to those batches.
    """
    flagged = derive(candidates, is_new="stored_batch IS NULL")
    ties = candidates.filter("batch_id = stored_batch")
    min_batch, max_batch = ties.selectExpr("min(batch_id)", "max(batch_id)").first()
    stored_raw = stored_facts.filter(
        f"batch_id BETWEEN {literal(min_batch)} AND {literal(max_batch)}"
    ).selectExpr(
        "event_id AS event_key",
        "batch_id",
        f"{_combine_raw_and_clean('coalesce')} AS as_sent",
    )
    join_keys = ["event_key", "batch_id"]
    matched = stored_raw.join(
        broadcast_if_small(ties.select(*join_keys)), join_keys, "left_semi"
    )
    joined = join_rollups(
        flagged,
        [summarise(matched, ["event_key"], rival="min(as_sent)")],
        join_keys[:1],
    )
    return joined.filter(
        f"is_new OR batch_id < stored_batch OR {_RAW_EVENT_STRUCT} < rival"
    )


def dedupe_events(
    arrivals: DataFrame, store: Store, state_partitions: int | None = None
) -> DataFrame:
    """Upsert incoming events into the fact table, keeping each id's row from the earliest batch.

    A late-arriving row from an earlier batch replaces the stored one. Seen ids never expire, so
    duplicates are detected however far apart they arrive. Nearly all changes are inserts, which
    compaction would only copy, so the fact table is never compacted.
    """
    dated_events = events.filter_dated_events(_with_event_key(arrivals))
    schema = dict(_fact_rows(dated_events).dtypes)
    table = KeyedTable(
        store, FACT_TABLE, ["event_id"], schema, ["batch_id"], compact_after=inf
    )

    def merge_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        candidates = events.deduplicate_events(micro_batch)
        if table.version() is None:
            upserts = derive(candidates, is_new="true")
        else:
            stored_facts = table.history(before=micro_batch_id)
            if not has_seen_ids(store, ID_TABLE):
                id_index.add(_source_event_ids(stored_facts), micro_batch_id - 1)
            stored_batches = id_index.stored_batches(
                checkpoint(micro_batch.select("event_key").distinct()), micro_batch_id
            )
            with_stored_batch = checkpoint(
                join_rollups(candidates, [stored_batches], ["event_key"])
            )
            upserts = _filter_upsert_candidates(with_stored_batch, stored_facts)
        written = table.merge(
            _fact_rows(upserts, "is_new"), micro_batch_id, is_new="is_new"
        )
        # A replayed micro-batch adds its ids again, which does not affect lookups.
        id_index.add(_source_event_ids(written), micro_batch_id)

    with seen_ids(store, ID_TABLE, state_partitions) as id_index:
        merge_micro_batches(dated_events, table, merge_batch)
    return table.read().drop("as_sent")
