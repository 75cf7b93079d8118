"""Running totals, row numbers and group totals that never put a large group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelhouse.functions.logic import column
from funnelhouse.operators.joins import lookup
from funnelhouse.operators.relational import derive, fits_one_task, summarise
from funnelhouse.session import checkpoint

Order = Sequence[Column | str]


def running_totals(
    df: DataFrame, by: Sequence[str], order: Order, /, **weights: str
) -> DataFrame:
    """Add a cumulative sum `<name>` and a group total `<name>_total` for each weight.

    `order` must be unique within a group, and weights must not be null. Null keys form a group.

    A DataFrame too large for one task is range-partitioned. Each partition is summed separately,
    and groups that span partitions are offset by their preceding sums. Range boundaries are
    sampled, so the partitions are checkpointed to keep them identical across readers and retries.
    """
    if by and fits_one_task(df):
        return _window_sums(df, by, order, weights)

    chunks = _range_partition(df, by, order)
    # Only a partition's first and last groups can span partitions: at most two rows per partition.
    offsets = F.broadcast(_partition_offsets(chunks, by, weights))
    local_sums = _window_sums(chunks, ["_piece"], order, weights).join(
        offsets, "_piece", "left"
    )
    adjusted_sums = {}
    for name in weights:
        adjusted_sums[name] = f"{name} + coalesce(_before_{name}, 0)"
        adjusted_sums[f"{name}_total"] = f"coalesce(_total_{name}, {name}_total)"
    return derive(local_sums, **adjusted_sums).drop(*offsets.columns)


def _range_partition(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Range-partition and checkpoint `df`, adding a chunk key `_piece` (group and partition ID)."""
    chunk_key = (
        f"struct({', '.join([*map(column, by), 'spark_partition_id() AS _range'])})"
    )
    return checkpoint(derive(df.repartitionByRange(*by, *order), _piece=chunk_key))


def _window_sums(
    df: DataFrame, by: Sequence[str], order: Order, weights: Mapping[str, str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, weight in weights.items():
        total = F.expr(f"sum({weight})")
        sums |= {
            name: total.over(running_window),
            f"{name}_total": total.over(full_window),
        }
    return df.withColumns(sums)


def _partition_offsets(
    chunks: DataFrame, by: Sequence[str], weights: Mapping[str, str]
) -> DataFrame:
    """Return the preceding sums and group totals for each chunk of a multi-partition group.

    The window processes only one row per group and partition.
    """
    sums = summarise(
        chunks, ["_piece"], **{f"_own_{n}": f"sum({w})" for n, w in weights.items()}
    )
    cumulative = _window_sums(
        sums.selectExpr("*", "_piece.*"),
        by,
        ["_range"],
        {"_pieces": "1", **{name: f"_own_{name}" for name in weights}},
    )
    return cumulative.filter("_pieces_total > 1").selectExpr(
        "_piece",
        *(f"{name} - _own_{name} AS _before_{name}" for name in weights),
        *(f"{name}_total AS _total_{name}" for name in weights),
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, or globally if `by` is empty."""
    return running_totals(df, by, order, **{name: "1"}).drop(f"{name}_total")


def with_next_value(
    df: DataFrame, by: Sequence[str], order: str, value: str
) -> DataFrame:
    """Add `next`, the lead of the non-null expression `value` in each group, and `is_first`.

    The `order` column must be unique within a group. Large groups are range-partitioned as in
    `running_totals`.
    """
    keys = ", ".join(map(column, by))

    def add_lead(
        rows: DataFrame, partition_by: str, order_by: str, expr: str
    ) -> DataFrame:
        window = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
        return derive(
            rows, next=f"lead({expr}) {window}", is_first=f"row_number() {window} = 1"
        )

    if fits_one_task(df):
        return add_lead(df, keys, order, value)
    chunks = _range_partition(df, by, [order])
    heads = summarise(chunks, ["_piece"], head=f"min_by({value}, {order})").select(
        "*", "_piece.*"
    )
    # Only a partition's first and last groups can span partitions: at most two rows per partition.
    boundaries = add_lead(heads, keys, "_range", "head").filter(
        "next IS NOT NULL OR NOT is_first"
    )
    boundaries = F.broadcast(
        boundaries.selectExpr("_piece", "next AS _beyond", "is_first AS _opens")
    )
    return derive(
        add_lead(chunks, "_piece", order, value).join(boundaries, "_piece", "left"),
        next="coalesce(next, _beyond)",
        is_first="is_first AND _opens IS NOT FALSE",
    ).drop(*boundaries.columns)


def with_group_totals(
    df: DataFrame, by: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Add group-level aggregates to every row, e.g. to compute its share of the group total."""
    keys = ", ".join(map(column, by)) or "true"
    if fits_one_task(df):
        return derive(
            df, **{n: f"{a} OVER (PARTITION BY {keys})" for n, a in aggregates.items()}
        )
    keyed = derive(checkpoint(df), _group=f"struct({keys})")
    return lookup(keyed, summarise(keyed, ["_group"], **aggregates), ["_group"]).drop(
        "_group"
    )


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first `k` rows by `order`, with their 1-based rank in `place`."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order)))
