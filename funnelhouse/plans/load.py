"""Load the nightly file delivery into the staging tables.

Each load adds one partition per staging table under the output location. Older batches are left
in place, and `current_inputs` reads them all as one table.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelhouse.functions.logic import case_when, literal
from funnelhouse.operators.joins import densify
from funnelhouse.operators.relational import derive, literal_table, stack, summarise
from funnelhouse.plans.load_log import LOAD_LOG, LoadLog
from funnelhouse.plans.steps import (
    FAILED,
    PENDING,
    SUCCESS,
    StepFailed,
    logged_layer,
    output_store,
    run_step,
    run_steps,
    utc_now,
    write_table,
)
from funnelhouse.session import checkpoint
from funnelhouse.sources.csv_files import read_delivery, find_unreadable_file
from funnelhouse.sources.files import list_files
from funnelhouse.sources.schemas import FEEDS, STAGE_PREFIX, STAGE_TABLES
from funnelhouse.sources.store import Store
from funnelhouse.sources.tables import InputFolder, Tables
from funnelhouse.warehouse import extracts

# Default logical load time. It identifies the nightly run and is not wall-clock time.
DEFAULT_LOADED_AT = datetime(2026, 5, 21, 2)

LAYER = "load"
QUARANTINE = "quarantine_lines"
BATCH_COLUMN = "batch_id"
EVENT_STAGE = "stage_product_events"
LOG_COLUMNS = {
    "source_file": "string",
    "table_name": "string",
    "batch_id": "bigint",
    "load_status": "string",
    "rows_loaded": "bigint",
    "rows_rejected": "bigint",
    "error_message": "string",
}


def read_load_log(store: Store) -> DataFrame:
    """Return the load outcome of each file in every batch loaded into the store."""
    log = LoadLog(store).current()
    return (
        literal_table(store.spark, LOG_COLUMNS, [])
        if log is None
        else log.select(*LOG_COLUMNS)
    )


def _next_batch_id(inputs: Tables, store: Store) -> int:
    tables = [inputs[name] for name in STAGE_TABLES]
    if (log := LoadLog(store).current()) is not None:
        tables.append(log)
    batches = stack(df.select(BATCH_COLUMN) for df in tables)
    max_batch_id = batches.selectExpr(f"coalesce(max({BATCH_COLUMN}), 0)").first()[0]
    # An empty delivery has no row in the log, but still consumes a batch id.
    return max([max_batch_id, *store.parts(QUARANTINE, BATCH_COLUMN)]) + 1


def _write_batch(
    records: DataFrame, store: Store, batch_id: int, loaded_at: datetime
) -> DataFrame:
    """Overwrite the batch's staging and quarantine partitions and return row counts per file."""

    def write_stage(feed: str) -> DataFrame:
        staged = extracts.staged_rows(records, feed, batch_id, loaded_at)
        name = STAGE_PREFIX + feed
        return store.replace_part(
            name, BATCH_COLUMN, batch_id, staged.selectExpr(*STAGE_TABLES[name])
        )

    def write_quarantine() -> DataFrame:
        return store.replace_part(
            QUARANTINE, BATCH_COLUMN, batch_id, extracts.rejected_lines(records)
        )

    stage_steps = {STAGE_PREFIX + feed: partial(write_stage, feed) for feed in FEEDS}
    written = run_steps(store.spark, {**stage_steps, QUARANTINE: write_quarantine})
    outcomes = stack(
        df.selectExpr("source_file", f"{name == QUARANTINE} AS is_rejected")
        for name, df in written.items()
    )
    return summarise(
        outcomes,
        ["source_file"],
        rows_loaded="count_if(NOT is_rejected)",
        rows_rejected="count_if(is_rejected)",
    )


def load_delivery(
    lines: DataFrame, inputs: Tables, store: Store, loaded_at: datetime
) -> DataFrame:
    """Load delivered lines as one batch and return its log, one row per file.

    The log is written first as PENDING and last with each file's outcome, so a batch counts as
    loaded only once all its rows are stored. Reloading it is then a no-op. Events are append-only,
    so an event file redelivered alongside new files is skipped and logged with zero rows.
    """
    log, started_at = LoadLog(store), utc_now()
    manifest = run_step(
        "read_delivery", lambda: checkpoint(extracts.build_file_manifest(lines))
    )
    delivery_id = manifest.selectExpr("coalesce(bit_xor(checksum), 0)").first()[0]

    def choose_batch() -> tuple[int, bool]:
        existing_batch = log.earlier_batch(manifest, delivery_id, loaded_at)
        batch = existing_batch or (_next_batch_id(inputs, store), False)
        log.require_finished(but=batch[0])
        return batch

    batch_id, is_loaded = run_step("choose_batch", choose_batch)
    if is_loaded:
        return read_load_log(store).filter(f"{BATCH_COLUMN} = {batch_id}")

    def write_log(
        entries: DataFrame, status: str, completed_at: datetime | None
    ) -> DataFrame:
        log_rows = derive(
            entries,
            batch_id=f"{batch_id}L",
            load_status=status,
            delivery_id=f"{delivery_id}L",
            loaded_at=literal(loaded_at),
            load_started_at=literal(started_at),
            load_completed_at=f"CAST({literal(completed_at)} AS TIMESTAMP_NTZ)",
        )
        return run_step(LOAD_LOG, lambda: log.add(log_rows))

    has_history = log.current() is not None
    pending = write_log(
        derive(manifest, rows_loaded="0L", rows_rejected="0L"), literal(PENDING), None
    )
    files_to_load = (
        log.not_loaded_before(pending, EVENT_STAGE, batch_id)
        if has_history
        else pending
    )
    counts = _write_batch(
        extracts.readable_records(lines, files_to_load), store, batch_id, loaded_at
    )
    final_status = case_when({SUCCESS: "error_message IS NULL"}, otherwise=FAILED)
    finished = write_log(
        densify(manifest, counts, ["source_file"]), final_status, utc_now()
    )
    return finished.selectExpr(*LOG_COLUMNS)


def _land_files(store: Store, delivery: str) -> DataFrame:
    """Write all delivered lines to the landing table, plus a placeholder line 0 for each file.

    The placeholder ensures a file is logged even if nothing can be read from it. If a file is
    corrupt, the write is retried without it, so that it is never partially loaded.
    """
    spark = store.spark
    file_names = list_files(spark, str(delivery))
    placeholders = spark.range(1 if file_names else 0).select(
        F.explode(F.split(F.lit("\0".join(file_names)), "\0")).alias("source_file"),
        F.col("id").alias("line_no"),
    )

    def read_lines() -> DataFrame:
        return stack([read_delivery(spark, delivery, file_names), placeholders])

    while True:
        try:
            return write_table(store, "landed_lines", read_lines)
        except StepFailed as error:
            if (corrupt_file := find_unreadable_file(error, file_names)) is None:
                raise
            file_names.remove(corrupt_file)


def read_delivery_lines(
    inputs: InputFolder, store: Store, delivery: str | None
) -> DataFrame:
    """Read the lines to load from the delivery folder, or from `extract_lines` if none is given."""
    if delivery is None:
        return inputs["extract_lines"]
    return run_step("list_delivery", lambda: _land_files(store, delivery))


def load_extracts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    loaded_at: datetime = DEFAULT_LOADED_AT,
    delivery: str | None = None,
) -> DataFrame:
    """Load the nightly files into the staging tables as one new batch and return its load log.

    Invalid lines are quarantined and unreadable files are logged; neither aborts the load.
    """
    inputs = InputFolder(spark, folder)
    store = output_store(spark, output, LAYER)
    with logged_layer(store, LAYER, loaded_at):
        return load_delivery(
            read_delivery_lines(inputs, store, delivery), inputs, store, loaded_at
        )


def _readable_records(lines: DataFrame, store: Store, manifest_table: str) -> DataFrame:
    manifest = write_table(
        store, manifest_table, lambda: extracts.build_file_manifest(lines)
    )
    return extracts.readable_records(lines, manifest)


def extract_rejects(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Validate a delivery without loading it, then quarantine and return the rejected lines."""
    inputs = InputFolder(spark, folder)
    store = output_store(spark, output, "rejects")
    records = _readable_records(
        read_delivery_lines(inputs, store, delivery), store, "checked_files"
    )
    return write_table(
        store, "quarantine_checked_lines", lambda: extracts.rejected_lines(records)
    )


def stage_account_extract(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    loaded_at: datetime = DEFAULT_LOADED_AT,
    delivery: str | None = None,
) -> DataFrame:
    """Parse the delivered account lines and write them as the next batch, with line-level lineage.

    The rows are written to `account_extract`; a rerun overwrites the batch.
    """
    inputs = InputFolder(spark, folder)
    store = output_store(spark, output, "account-extract")
    lines = extracts.filter_feed_lines(
        read_delivery_lines(inputs, store, delivery), "accounts"
    )
    batch_id = run_step("choose_batch", lambda: _next_batch_id(inputs, store))
    records = _readable_records(lines, store, "account_extract_files")
    staged = extracts.staged_rows(records, "accounts", batch_id, loaded_at)
    name = "account_extract"
    written = run_step(
        name, lambda: store.replace_part(name, BATCH_COLUMN, batch_id, staged)
    )
    return derive(written, batch_id=f"{batch_id}L").selectExpr(*staged.columns)
