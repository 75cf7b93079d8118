"""Run job steps, in parallel where they are independent, and report failures by step name."""

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from funnelhouse.functions.logic import literal, is_in
from funnelhouse.operators.relational import literal_table, stack, summarise
from funnelhouse.sources.schemas import to_ddl
from funnelhouse.sources.store import Store

logger = logging.getLogger(__name__)

# A table is planned inside its step, so planning errors are also attributed to that step.
TableBuilder = Callable[[], DataFrame]

RUN_LOG = "run_log"
PENDING = "PENDING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
MAX_PARALLEL_STEPS = 8

_CANCEL_SECONDS = 0.02
_RUN_LOG_SCHEMA = {
    "layer": "string",
    "as_of": "timestamp_ntz",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "elapsed_seconds": "double",
    "status": "string",
    "failed_step": "string",
    "error_message": "string",
}


class StepFailed(RuntimeError):
    """Raised when a job step fails. `step` holds the step's name."""

    def __init__(self, step: str, cause: Exception) -> None:
        super().__init__(f"step {step} failed: {cause}")
        self.step = step


class BrokenKey(ValueError):
    """Raised when a written table has a null or duplicate key."""


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. Used only for logging."""
    return datetime.now(UTC).replace(tzinfo=None)


def output_store(spark: SparkSession, output: str | None, job_name: str) -> Store:
    """Return the store at `output`, or a new scratch store in the shared folder."""
    store = Store.scratch(spark, job_name) if output is None else Store(spark, output)
    logger.info("%s writes to %s", job_name, store.root)
    return store


def run_step(name: str, action: Callable[[], Any]) -> Any:
    """Run one step and return its result, wrapping any error in `StepFailed`."""
    start_time = time.monotonic()
    try:
        result = action()
    except StepFailed:
        raise
    except Exception as error:
        raise StepFailed(name, error) from error
    logger.info("%s took %.1f s", name, time.monotonic() - start_time)
    return result


def run_steps(
    spark: SparkSession, steps: Mapping[str, Callable[[], Any]]
) -> dict[str, Any]:
    """Run independent steps in parallel, so that small ones don't leave the cluster idle.

    The first failure cancels the queued steps and the Spark jobs of the running ones. It is
    raised once they have all stopped.
    """
    sc = spark.sparkContext
    tag = f"steps-{uuid.uuid4().hex}"

    def run_tagged(name: str) -> Any:
        sc.addJobTag(tag)
        return run_step(name, steps[name])

    with ThreadPoolExecutor(MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_tagged), n) for n in steps
        ]
        done, not_done = wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(wait=False, cancel_futures=True)
        # A step may start several jobs, so cancelling once isn't enough.
        while not all(future.done() for future in not_done):
            sc.cancelJobsWithTag(tag)
            time.sleep(_CANCEL_SECONDS)
    for future in futures:
        if future in done and future.exception():
            raise future.exception()
    return {name: future.result() for name, future in zip(steps, futures, strict=True)}


def write_table(store: Store, name: str, recipe: TableBuilder) -> DataFrame:
    """Build and overwrite a table in a step of the same name, and return the written table."""
    return run_step(name, partial(_write, store, name, recipe))


def write_tables(store: Store, /, **builders: TableBuilder) -> dict[str, DataFrame]:
    """Like `write_table`, but write several independent tables in parallel."""
    return run_steps(
        store.spark, {n: partial(_write, store, n, b) for n, b in builders.items()}
    )


def _write(store: Store, name: str, recipe: TableBuilder) -> DataFrame:
    return store.replace(name, recipe())


def validate_key(df: DataFrame, key: str) -> DataFrame:
    """Return `df`, or raise `BrokenKey` if its key has null or duplicate values."""
    if violation_count := df.selectExpr(f"count(*) - count(DISTINCT {key})").first()[0]:
        raise BrokenKey(f"{violation_count} rows have a null or repeated {key}")
    return df


def write_and_validate(store: Store, name: str, df: DataFrame, key: str) -> DataFrame:
    """Overwrite a table, then check the written data with `validate_key`."""
    return validate_key(store.replace(name, df), key)


def layer_report(
    tables: Mapping[str, DataFrame], get_metrics: Callable[[str], Mapping[str, str]]
) -> DataFrame:
    """Return one row per table in build order, with row count, account count and extra metrics."""

    def summarise_table(step_no: int, name: str) -> DataFrame:
        has_accounts = "account_id" in tables[name].columns
        return summarise(
            tables[name],
            [],
            table_name=literal(name),
            step_no=str(step_no),
            row_count="count(*)",
            account_count=(
                "count(DISTINCT account_id)" if has_accounts else "bigint(NULL)"
            ),
            **get_metrics(name),
        )

    return stack(
        summarise_table(step_no, name) for step_no, name in enumerate(tables, 1)
    )


@contextmanager
def logged_layer(store: Store, layer: str, as_of: datetime) -> Iterator[None]:
    """Record a layer's start time, end time and final status in the run log.

    A killed run leaves a PENDING entry with no subsequent entry.
    """
    started_at = utc_now()

    def log_status(
        status: str, step: str | None = None, message: str | None = None
    ) -> None:
        ended_at = None if status == PENDING else utc_now()
        elapsed = ended_at and (ended_at - started_at).total_seconds()
        entry = (layer, as_of, started_at, ended_at, elapsed, status, step, message)
        store.append(RUN_LOG, literal_table(store.spark, _RUN_LOG_SCHEMA, [entry]))
        logger.info("%s layer: %s after %.1f s", layer, status, elapsed or 0)

    log_status(PENDING)
    try:
        yield
    except Exception as error:
        log_status(FAILED, getattr(error, "step", None), str(error))
        raise
    log_status(SUCCESS)


def latest_run(store: Store, *layers: str) -> Row | None:
    """Return the latest run log entry across the given layers, used to detect stale layers."""
    if not store.is_complete(RUN_LOG):
        return None
    entries = store.read(RUN_LOG, to_ddl(_RUN_LOG_SCHEMA)).filter(
        is_in("layer", layers)
    )
    return entries.orderBy(F.desc("started_at"), F.desc("ended_at")).first()
