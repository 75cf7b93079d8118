"""Track the IDs in an event fact using a narrow table bucketed by ID."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame

from funnelhouse.functions.logic import literal, is_in
from funnelhouse.operators.relational import summarise
from funnelhouse.sources.files import full_uri, list_names
from funnelhouse.sources.store import HISTORY_CODEC, Store

# Up to this many IDs are looked up with an IN filter, which enables bucket pruning.
MAX_LISTED_IDS = 100


@dataclass(frozen=True)
class SeenIds:
    """Maps each `event_key` to the `batch_id` of its stored row and the delivery it arrived in."""

    table: str
    buckets: int

    def add(self, ids: DataFrame, delivery: int = 0, replace: bool = False) -> None:
        """Append `event_key` and `batch_id` rows, or overwrite the table if `replace` is set."""
        df = ids.selectExpr("event_key", "batch_id", f"{delivery:d}L")
        df.repartition(self.buckets, "event_key").write.insertInto(self.table, replace)

    def stored_batches(self, keys: DataFrame, before: int = 1) -> DataFrame:
        """Return the `stored_batch` of each given `event_key` seen in an earlier delivery.

        The keys are repartitioned to match the buckets, so the history isn't shuffled.
        """
        keys.sparkSession.catalog.refreshTable(self.table)
        history = keys.sparkSession.table(self.table).filter(f"delivery < {before:d}")
        if len(key_rows := keys.take(MAX_LISTED_IDS + 1)) <= MAX_LISTED_IDS:
            matched = history.filter(
                is_in("event_key", [row.event_key for row in key_rows])
            )
        else:
            partitioned_keys = keys.repartition(self.buckets, "event_key").hint(
                "shuffle_hash"
            )
            matched = history.join(partitioned_keys, "event_key", "left_semi")
        return summarise(matched, ["event_key"], stored_batch="min(batch_id)")


def has_seen_ids(store: Store, name: str) -> bool:
    """Return whether the table has been written."""
    folders = list_names(store.spark, store.path(name), "buckets-")
    return any(store.is_complete(f"{name}/{folder}") for folder in folders)


@contextmanager
def seen_ids(store: Store, name: str, buckets: int | None = None) -> Iterator[SeenIds]:
    """Open the seen IDs table in a store. An existing table keeps its original bucket count.

    The bucket count defaults to the session's number of shuffle partitions.
    Spark reads bucketing metadata only from its catalog, so the table is registered while in use.
    """
    buckets = buckets or int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    for existing_folder in list_names(store.spark, store.path(name), "buckets-"):
        buckets = int(existing_folder.removeprefix("buckets-"))
    ids = SeenIds(f"seen_ids_{uuid.uuid4().hex}", buckets)
    location = unquote(full_uri(store.spark, store.path(f"{name}/buckets-{buckets:d}")))
    store.spark.sql(
        f"CREATE TABLE {ids.table} (event_key string, batch_id bigint, delivery bigint) "
        f"USING parquet OPTIONS (compression {literal(HISTORY_CODEC)}) "
        f"CLUSTERED BY (event_key) SORTED BY (event_key) INTO {ids.buckets} BUCKETS "
        f"LOCATION {literal(location)}"
    )
    try:
        yield ids
    finally:
        store.spark.sql(f"DROP TABLE {ids.table}")
