"""Deduplication of rows by key.

These operators use aggregates rather than windows: partial aggregation before the shuffle reduces
any key to one row per task. Windows are used only for keys known to have few rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.functions.logic import column, literal
from funnelhouse.operators.bitsets import BITS, WORD, bit_mask, pack_bitsets
from funnelhouse.operators.joins import find_hot_keys
from funnelhouse.operators.relational import (
    derive,
    fits_one_task,
    scalar,
    stack,
    summarise,
)
from funnelhouse.session import checkpoint

COPIES_PER_BLOCK = 50_000

# Caps the size of the broadcast Bloom filter of duplicate keys. False positives increase as it
# fills, to 3% at a million duplicate keys. They add shuffle volume but don't change the result.
REPEAT_FILTER_BITS = 1 << 25


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by the `order` expressions ascending with nulls first.

    The remaining columns break ties from left to right, so the result is deterministic.
    """
    return _select_row_per_key(df, keys, order, "min")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key, using the same ordering as `first_per_key`."""
    return _select_row_per_key(df, keys, order, "max")


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    tie_breakers = [column(name) for name in df.columns if name not in (*keys, *order)]
    selected = summarise(
        df, keys, _row=f"{agg_func}(struct({', '.join([*order, *tie_breakers])}))"
    )
    return selected.selectExpr(
        *(
            column(name) if name in keys else f"_row.{column(name)}"
            for name in df.columns
        )
    )


def flag_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column that is true for the one row per key that `first_per_key` selects.

    Only key hashes are shuffled to find duplicate keys, followed by the rows that may have one.
    Rows with hot keys are partitioned by content instead of by key, and are flagged by a
    broadcast join to an aggregate that selects the first row.
    """
    partition_by = ", ".join(map(column, keys))
    order_by = ", ".join(
        [*order, *(column(c) for c in df.columns if c not in (*keys, *order))]
    )
    window_flag = {
        name: f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"
    }
    if fits_one_task(df):
        return derive(df, **window_flag)

    key_hash = f"xxhash64({partition_by})"
    counts = summarise(derive(df, _key_hash=key_hash), ["_key_hash"], _rows="count(*)")
    duplicate_hashes = checkpoint(counts.filter("_rows > 1"))
    candidates, unique_rows = _split_by_hashes(df, key_hash, duplicate_hashes)
    unique_rows = derive(unique_rows, **{name: "true"})
    if (
        hot_keys := checkpoint(find_hot_keys(duplicate_hashes, "_key_hash", "_rows"))
    ).isEmpty():
        return stack([unique_rows, derive(candidates, **window_flag)])

    def join_hot_keys(how: str) -> DataFrame:
        return candidates.join(
            F.broadcast(hot_keys), F.expr(f"{key_hash} = _key_hash"), how
        )

    hot_rows = checkpoint(with_surrogate_key(join_hot_keys("left_semi"), "_row", ""))
    first_row_ids = summarise(
        hot_rows, keys, _pick=f"min(struct({order_by}, _row))._row"
    ).select("_pick")
    flagged = hot_rows.join(F.broadcast(first_row_ids), F.expr("_row = _pick"), "left")
    flagged = derive(flagged, **{name: "_pick IS NOT NULL"}).drop("_row", "_pick")
    return stack(
        [unique_rows, derive(join_hot_keys("left_anti"), **window_flag), flagged]
    )


def _split_by_hashes(
    df: DataFrame, key_hash: str, listed: DataFrame
) -> tuple[DataFrame, ...]:
    """Split rows into possible matches and definite non-matches for `_key_hash` in `listed`."""
    probe_bit, build_bit = (
        f"pmod({value}, {REPEAT_FILTER_BITS:d})" for value in (key_hash, "_key_hash")
    )
    bloom_filter = pack_bitsets(listed, [], build_bit).selectExpr(
        f"{WORD} AS _word", f"{BITS} AS _bits"
    )
    joined = df.join(
        F.broadcast(bloom_filter), F.expr(f"shiftright({probe_bit}, 6) = _word"), "left"
    )
    is_set = f"(coalesce(_bits, 0) & {bit_mask(probe_bit)}) <> 0"
    return tuple(
        joined.filter(condition).drop("_word", "_bits")
        for condition in (is_set, f"NOT ({is_set})")
    )


def latest_batch(df: DataFrame, batch_column: str = "batch_id") -> DataFrame:
    """Filter to the latest batch. The filter is pushed down, so the scan skips other batches."""
    return df.filter(F.col(batch_column) == scalar(df, f"max({column(batch_column)})"))


def dropped_rows(df: DataFrame, kept: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` with copies missing from `kept`, counted in `dropped_copies`."""
    signed = stack([derive(df, _sign="1"), derive(kept, _sign="-1")])
    return summarise(signed, df.columns, dropped_copies="sum(_sign)").filter(
        "dropped_copies > 0"
    )


def row_digest(columns: Sequence[str]) -> str:
    """Return a SQL expression for a 128-bit hash of the columns, as a hex string."""
    values = ", ".join(f"CAST({column(name)} AS STRING)" for name in columns)
    return f"left(sha2(to_json(array({values})), 256), 32)"


def with_surrogate_key(df: DataFrame, name: str, prefix: str) -> DataFrame:
    """Add a unique, deterministic surrogate key based only on the table's content.

    The key combines a row digest with a sequence number among exact duplicates. Duplicates are
    counted and then exploded in blocks, so that a very large group is spread across tasks.
    """
    row_counts = summarise(df, df.columns, _copies="count(*)")
    blocks = derive(
        row_counts,
        _digest=row_digest(df.columns),
        _first=f"explode(sequence(1L, _copies, {COPIES_PER_BLOCK}L))",
    )
    if not fits_one_task(df):
        # Blocks are tiny until exploded, so set a partition count to stop AQE coalescing them.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        blocks = blocks.repartition(num_partitions, "_digest", "_first")
    exploded = derive(
        blocks,
        _copy=f"explode(sequence(_first, least(_first + {COPIES_PER_BLOCK - 1}, _copies)))",
    )
    keyed = derive(
        exploded, **{name: f"concat({literal(prefix)}, _digest, '-', _copy)"}
    )
    return keyed.drop("_copies", "_digest", "_first", "_copy")
