"""Helpers for running NumPy and Arrow code on size-bounded batches in Spark tasks."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import funnelhouse

TEXT_BATCH_BYTES = 2 << 20

# Distinguishes documents even if their ids are null or duplicated. The struct makes joins null-safe.
DOCUMENT_KEY = "struct(doc_id, xxhash64(text) AS text_hash)"


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library's location on the driver to the Python workers' PYTHONPATH.

    This is sufficient on a single machine or with a shared mount. Otherwise, use `--py-files`.
    """
    environment = spark.sparkContext.environment
    existing_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    paths = dict.fromkeys(
        [*filter(None, existing_paths), str(Path(funnelhouse.__file__).parents[1])]
    )
    environment["PYTHONPATH"] = os.pathsep.join(paths)


def release_memory() -> None:
    """Return unused Arrow memory to the OS so that reused workers don't stay at their peak usage."""
    pa.default_memory_pool().release_unused()


def group_count(spark: SparkSession, total_size: int, group_size: int) -> int:
    """Return enough hash groups to limit each to about `group_size` and keep every core busy."""
    return max(
        -(-total_size // group_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`. An oversized entry gets its own slice."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right"))
        yield slice(start, start := max(stop, start + 1))


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in order, in batches of about `batch_bytes`. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[batch] for batch in iter_batch_slices(sizes, batch_bytes))


def make_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `batch_fn` to batches of texts, returning one value per text.

    Unnest array results with `explode_outer` or `inline_outer`. With `explode` or `inline`, Spark
    adds a filter that also evaluates the UDF, in a second Python worker per task. Workers are
    pooled and reused in rotation, so the executor would then hold twice their memory and caches.
    """
    add_library_to_worker_path(spark)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = []
        for batch in iter_text_batches(texts, batch_bytes):
            results.append(batch_fn(batch))
            release_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_batches, return_type)
