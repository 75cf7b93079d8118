"""Helpers to stream a directory of Parquet files and run queries with the availableNow trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from funnelhouse.sources.keyed_table import KeyedTable
from funnelhouse.sources.schemas import TABLES, to_ddl
from funnelhouse.sources.store import Store

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# State never expires, so keep it on disk and checkpoint only each micro-batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Stream a directory's Parquet files with the table's declared schema, reading each once."""
    reader = spark.readStream.schema(to_ddl(TABLES[table])).option(
        "recursiveFileLookup", True
    )
    if files_per_delivery:
        reader = reader.option("maxFilesPerTrigger", files_per_delivery)
    return reader.parquet(str(input_dir))


def run_available_now(
    writer: DataStreamWriter,
    store: Store,
    name: str,
    state_partitions: int | None = None,
) -> None:
    """Resume the named stream from its checkpoint, process all available data, then stop.

    The shuffle partition count at first start permanently fixes the number of state partitions.
    It is usually sized for batch jobs, so `state_partitions` can override it. State uses RocksDB.
    """
    checkpointed_writer = writer.option(
        "checkpointLocation", store.path(f"progress/{name}")
    )
    conf = store.spark.conf
    overrides = {
        _SHUFFLE_PARTITIONS: state_partitions or conf.get(_SHUFFLE_PARTITIONS),
        **_ROCKSDB_STATE_SETTINGS,
    }
    original_settings = {setting: conf.get(setting, None) for setting in overrides}
    try:
        for setting, value in overrides.items():
            conf.set(setting, value)
        query = checkpointed_writer.trigger(availableNow=True).start()
    finally:
        for setting, value in original_settings.items():
            if value is None:
                conf.unset(setting)
            else:
                conf.set(setting, value)
    query.awaitTermination()


def merge_micro_batches(
    stream: DataFrame,
    table: KeyedTable,
    merge_batch: Callable[[DataFrame, int], object],
    state_partitions: int | None = None,
) -> None:
    """Call `merge_batch` with each micro-batch's new or updated rows and its id."""
    writer = stream.writeStream.outputMode("update").foreachBatch(merge_batch)
    run_available_now(writer, table.store, table.name, state_partitions)
